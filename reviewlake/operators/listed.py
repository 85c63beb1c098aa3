"""Products already listed under a requested name, typing errors forgiven.

Two names with k errors between them become equal if up to k letters are left out of each.
So a name is looked up by everything that remains of it when up to k letters are left out,
which only names that are nearly the same have in common, however many share their first or
last word. The number of errors is then worked out for the names found.

Long names would have too many such remainders. A name with k errors, cut into k + 2 parts,
still has two parts without an error, so long names are looked up by every two of their parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.insights import compared_text

MOST_ERRORS = 2
LETTERS_PER_ERROR = 4
# Requested names with more letters are looked up by parts. They may have MOST_ERRORS.
LONG = 30
PARTS = MOST_ERRORS + 2


def _without(text: Column, i: Column) -> Column:
    """``text`` without its i-th letter, counted from 1."""
    return F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))


def _remainders(name: Column, errors: Column) -> Column:
    """Hashes of what remains of a name with up to ``errors`` letters left out."""
    one = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: _without(name, i))
    two = F.flatten(F.transform(one, lambda rest, i: F.transform(
        F.sequence(i + 1, F.greatest(i + 1, F.length(rest))), lambda j: _without(rest, j))))
    left = F.when(errors == 0, F.array(name)).when(errors == 1, F.concat(F.array(name), one)).otherwise(F.concat(F.array(name), one, two))
    return F.transform(left, lambda rest: F.xxhash64(rest))


def _part(name: Column, length: Column, i: Column, moved: Column) -> Column:
    """The i-th of equal parts of a name that is ``length`` long, read ``moved`` letters on."""
    start, end = F.floor(length * i / PARTS), F.floor(length * (i + 1) / PARTS)
    return name.substr(start.cast("int") + moved + 1, (end - start).cast("int"))


def _two_parts(name: Column, moves: list[tuple[int, int, int]]) -> Column:
    """Hashes of every two parts of a name, for each (longer, moved_i, moved_j): by how many
    letters it can be longer than the listed one, and its parts be moved."""
    shapes = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("i", "j", "longer", "moved_i", "moved_j"), (i, j, *move))])
                       for i in range(PARTS) for j in range(i + 1, PARTS) for move in moves])

    def key(s: Column) -> Column:
        length = F.length(name) - s["longer"]
        return F.xxhash64(length, s["i"], s["j"], _part(name, length, s["i"], s["moved_i"]), F.lit("\n"),
                          _part(name, length, s["j"], s["moved_j"]))

    return F.transform(shapes, key)


def find_listed_products(products: DataFrame, requests: DataFrame, most: int = 5) -> DataFrame:
    """(seq, position, product_id, product_name, edits): for each request the ``most``
    products whose names differ from the requested one by the fewest inserted, deleted or
    replaced characters, at most 2 and at most a quarter of the name's length. Case and
    white space don't count; missing and blank names match nothing.

    Each different name is looked up once, however often it is requested or listed, and
    only its first ``most`` products can be among the answers.
    """
    # A name gives about a hundred rows to look up. With a fixed number of partitions, Spark
    # doesn't put all names into a few tasks because they are small before that.
    spread = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_id = Window.partitionBy("name").orderBy("product_id")
    listed = (products.select("product_id", "product_name", compared_text("product_name").alias("name")).filter("name != ''")
              .repartition(spread, "name").withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= most))
    wanted = requests.select("seq", compared_text("product_name").alias("name")).filter("name != ''")

    name, length = F.col("name"), F.length("name")
    errors = lambda letters: F.least(F.lit(MOST_ERRORS), F.floor(letters / LETTERS_PER_ERROR)).cast("int")
    span = range(-MOST_ERRORS, MOST_ERRORS + 1)
    moves = [(longer, a, b) for longer in span for a in span for b in span if abs(a) + abs(b - a) + abs(longer - b) <= MOST_ERRORS]
    sought = (wanted.select("name").repartition(spread, "name").distinct()
              .select(name.alias("wanted"), errors(length).alias("most_errors"), F.explode(F.array_distinct(
                  F.when(length <= LONG, _remainders(name, errors(length))).otherwise(_two_parts(name, moves)))).alias("key")))
    # A requested name can be longer or shorter than the listed one by MOST_ERRORS.
    none = F.array().cast("array<bigint>")
    kept = (listed.filter("place = 1").select("name", F.explode(F.array_distinct(F.concat(
        F.when(length <= LONG + MOST_ERRORS, _remainders(name, errors(length + MOST_ERRORS))).otherwise(none),
        F.when(length > LONG - MOST_ERRORS, _two_parts(name, [(0, 0, 0)])).otherwise(none)))).alias("key")))
    # Spark judges both sides by their names alone and would broadcast them; the hint keeps it from that.
    close = (sought.hint("merge").join(kept, "key").withColumn("edits", F.levenshtein("wanted", "name", MOST_ERRORS))
             .filter("edits between 0 and most_errors").select("wanted", "name", "edits").distinct())

    best = Window.partitionBy("wanted").orderBy("edits", "product_id")
    answers = (close.join(listed, "name").withColumn("position", F.row_number().over(best)).filter(F.col("position") <= most)
               .select("wanted", "position", "product_id", "product_name", "edits"))
    return wanted.join(answers, F.col("name") == F.col("wanted")).select("seq", "position", "product_id", "product_name", "edits")
