"""One misspelt name for every city rule, typed by hand and independent of the rule tables."""

from pyspark.sql import functions as F

from orderscrub.functions import cities

#: By batch, in the order of its rules: spelling and city.
SPELLINGS = {
    "patch": "Bimringham=Birmingham",
    "a": """Antwrep=Antwerp Amsterdma=Amsterdam Abrcelona=Barcelona Ahmburg=Hamburg Amdrid=Madrid Amnchester=Manchester
            Amrseille=Marseille Avlencia=Valencia Aslzburg=Salzburg Apris=Paris Anples=Naples""",
    "b": "Barclona=Barcelona Begren=Bergen Belrin=Berlin Birmignham=Birmingham Brusesls=Brussels",
    "c_to_i": """Coepnhagen=Copenhagen Dubiln=Dublin Genvea=Geneva Galsgow=Glasgow Gotehnburg=Gothenburg Hamubrg=Hamburg Ebrlin=Berlin
                 Ebrgen=Bergen Eleds=Leeds Ilsbon=Lisbon Imlan=Milan Ivenna=Vienna Ibrmingham=Birmingham""",
    "l_to_n": """Masterdam=Amsterdam Natwerp=Antwerp Lgasgow=Glasgow Ledes=Leeds Libson=Lisbon Lonodn=London Loyn=Lyon Mardid=Madrid
                 Mancehster=Manchester Marsielle=Marseille Mlian=Milan Muncih=Munich Napels=Naples""",
    "o_to_z": """Rbussels=Brussels Ocpenhagen=Copenhagen Udblin=Dublin Ogthenburg=Gothenburg Olndon=London Ylon=Lyon Umnich=Munich Osol=Oslo
                 Pairs=Paris Prtoo=Porto Roem=Rome Rottredam=Rotterdam Salzbrug=Salzburg Stcokholm=Stockholm Valecnia=Valencia Veinna=Vienna
                 Zruich=Zurich""",
}

#: Names that look like a city of the rules but aren't it, and cities with an addition or a letter missing.
OTHERS = {"Lima": "Lima", "Toulon": "Toulon", "Ravenna": "Ravenna", "Nome": "Nome", "Milan (IT)": "Milan", "london, UK": "London", "Oslo-NO": "Oslo",
          "Manchster": "Manchester", "urich": "Zurich", "Lisbоn": "Lisbon", "New York": "New York"}


def test_every_rule_reads_its_misspelling(spark):
    expected = {}
    for batch, pairs in SPELLINGS.items():
        for number, pair in enumerate(pairs.split(), 1):
            spelling, city = pair.split("=")
            expected[spelling] = (f"{batch}:{number}", city)
    assert sorted(rule for rule, _ in expected.values()) == sorted(f"{b}:{n}" for b, n, _ in cities.rule_ids(cities.CITY_BATCHES))
    rows = spark.createDataFrame([(s,) for s in expected], "raw string")
    found = rows.select("raw", cities.deciding_rule("raw"), cities.standardize_city(F.concat(F.lit(" "), F.upper("raw")))).collect()
    assert {raw: (rule, city) for raw, rule, city in found} == expected


def test_other_names_stay_and_additions_go(spark):
    rows = spark.createDataFrame([(s,) for s in OTHERS], "raw string")
    assert dict(map(tuple, rows.select("raw", cities.standardize_city("raw")).collect())) == OTHERS
