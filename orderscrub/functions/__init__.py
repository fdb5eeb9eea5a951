"""Column -> Column cleaners built from Spark's built-in functions.

Every function here returns a Column expression; nothing runs Python per row.
Import the submodules directly: ``text``, ``dates``, ``money``, ``labels`` and
``cities``.
"""


def load_all() -> None:
    """Import every cleaner module so that all SQL functions are defined."""
    import importlib

    for name in ("text", "dates", "money", "labels", "cities"):
        importlib.import_module(f"orderscrub.functions.{name}")
