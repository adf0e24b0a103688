"""The route network as a graph, and carriers whose names are spelled in several ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.kpi import airline_code
from tarmac.session import work_root

c = F.col
#: Words after a name that only tell a company's legal form.
LEGAL_FORMS = ("ltd", "limited", "inc", "llc", "plc")
#: Steps that are planned together before their result is checked.
_STEPS_AT_ONCE = 20


def airport_importance(flights: DataFrame, follows: float = 0.85, tolerance: float = 1e-7) -> DataFrame:
    """Per airport: departures, arrivals, and the share of time that a random traveller spends there.

    At each step the traveller takes one of the flights that leave, with probability ``follows``, or
    else, and where none leaves, moves to any airport. All airports are equally likely to be moved to, so the
    shares are in proportion to weights w that satisfy: w = 1 + ``follows`` x the weight that arrives by flights.
    Flights are counted per route once. After that each step joins routes and airports only, whose
    number doesn't grow with the flights. Steps end when no weight grows by more than ``tolerance`` of itself.
    """
    work_root(flights.sparkSession)
    routes = flights.where("dep_iata <> arr_iata").groupBy("dep_iata", "arr_iata").agg(F.count("*").alias("n")).checkpoint()
    side = lambda name, departures, arrivals: F.struct(c(name).alias("airport"), departures.alias("departures"), arrivals.alias("arrivals"))
    none = F.lit(0).cast("long")
    airports = routes.select(F.inline(F.array(side("dep_iata", c("n"), none), side("arr_iata", none, c("n"))))).groupBy("airport").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    ).checkpoint()
    leaving = airports.select(c("airport").alias("dep_iata"), "departures")
    parts = routes.join(leaving, "dep_iata").select("dep_iata", "arr_iata", (follows * c("n") / c("departures")).alias("part"))
    # A part of nothing from each airport to itself keeps those where no flight arrives.
    itself = airports.select(c("airport").alias("dep_iata"), c("airport").alias("arr_iata"), F.lit(0.0).alias("part"))
    parts = parts.unionByName(itself).checkpoint()
    weights = airports.select(c("airport").alias("dep_iata"), F.lit(1.0).alias("weight"))
    growth = 1.0
    while growth > tolerance:
        for _ in range(_STEPS_AT_ONCE):
            weights = parts.join(weights, "dep_iata").groupBy(c("arr_iata").alias("dep_iata")).agg((1 + F.sum(c("part") * c("weight"))).alias("weight"))
        weights = weights.checkpoint()
        both = weights.join(parts.join(weights, "dep_iata").groupBy(c("arr_iata").alias("dep_iata")).agg((1 + F.sum(c("part") * c("weight"))).alias("next")), "dep_iata")
        growth = both.agg(F.max(F.abs(c("next") / c("weight") - 1))).first()[0] or 0.0
    total = weights.agg(F.sum("weight").alias("total"))  # one row
    return airports.join(weights.withColumnRenamed("dep_iata", "airport"), "airport").join(F.broadcast(total)).select(
        "airport", "departures", "arrivals", (c("weight") / c("total")).alias("importance")
    )


@F.pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Lower case, without accents, punctuation, extra spaces and a last word for the legal form."""

    def plain(name: str) -> str:
        kinds = [(char, unicodedata.category(char)) for char in unicodedata.normalize("NFD", name.lower())]
        words = "".join(char if kind[0] == "L" or kind == "Nd" else " " for char, kind in kinds if kind[0] != "M").split()
        return " ".join(words[:-1] if len(words) > 1 and words[-1] in LEGAL_FORMS else words)

    return names.map(plain)


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``name``s whose edit distance is at most a tenth of the longer's length.

    A name of n characters may differ in k = n / 10 places. Cut into k + 1 parts, it has one that the
    other name holds as well, at most k places away. Only names that share the first five characters of such a part
    are compared; no part is shorter than that.
    """
    size = F.char_length("name")
    edits = F.floor(size / 10).cast("int")
    gram = lambda at: F.substring(c("name"), at + 1, F.lit(5))
    parts = F.transform(F.sequence(F.lit(0), edits), lambda i: F.floor(i * size / (edits + 1)).cast("int"))
    longer = names.where(size >= 10).select(c("name").alias("b"), F.explode(F.transform(parts, lambda at: F.struct(at.alias("at"), gram(at).alias("gram")))).alias("key"))
    # The longer name has at most a ninth more characters, so it may differ in this many places.
    most = F.floor(size / 9).cast("int")
    places = F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(size - 5, F.lit(0))), lambda at: F.transform(
        F.sequence(-most, most), lambda shift: F.struct((at + shift).alias("at"), gram(at).alias("gram"))
    )))
    shorter = names.where(size >= 9).select(c("name").alias("a"), F.explode(places).alias("key"))
    long_enough = F.char_length("b") >= F.char_length("a")
    close = F.levenshtein("a", "b") * 10 <= F.char_length("b")
    return shorter.join(longer, "key").where((c("a") != c("b")) & long_enough).select("a", "b").distinct().where(close)


def _with_groups(names: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``group`` to each ``name``: the least name that links lead to."""
    work_root(names.sparkSession)
    both = links.unionByName(links.select(c("b").alias("a"), c("a").alias("b"))).checkpoint()
    found = names.withColumn("group", c("name"))
    changed = True
    while changed:
        offered = both.join(found.select(c("name").alias("b"), "group"), "b").groupBy(c("a").alias("name")).agg(F.min("group").alias("offered"))
        least = F.least("group", "offered")
        found = found.join(offered, "name", "left").select("name", least.alias("group"), (least < c("group")).alias("moved")).checkpoint()
        changed = not found.where("moved").isEmpty()
        found = found.drop("moved")
    return found


def carrier_directory(flights: DataFrame) -> DataFrame:
    """Per carrier code and name: the name under which the carrier is filed, and its flights.

    Names are linked if their plain forms are nearly equal, also through others. A group goes by its
    spelling with most flights. Flights are counted per name first; the rest works on names only.
    """
    counts = flights.where(c("airline_name").rlike(r"[\p{L}\p{Nd}]")).groupBy(
        airline_code(c("flight_iata")).alias("airline_iata"), "airline_name"
    ).agg(F.count("*").alias("flights"))
    spellings = counts.groupBy("airline_name").agg(F.sum("flights").alias("n")).withColumn("name", plain_name("airline_name"))
    work_root(flights.sparkSession)
    spellings = spellings.checkpoint()
    names = spellings.select("name").distinct()
    grouped = spellings.join(_with_groups(names, similar_names(names)), "name")
    filed = grouped.groupBy("group").agg(F.min(F.struct(-c("n"), "airline_name"))["airline_name"].alias("carrier_name"))
    known = grouped.join(filed, "group").select("airline_name", "carrier_name")
    return counts.join(known, "airline_name").select("airline_iata", "airline_name", "carrier_name", "flights")
