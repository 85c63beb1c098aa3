"""Reading and writing the snapshots and request logs.

Tables live as Parquet under a folder, one ``<name>.parquet`` per table.
Snapshots are immutable: a change writes the next snapshot to a new folder and
never over the one being read.
"""

from __future__ import annotations

import secrets
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from reviewlake.schemas import ALL_TABLES, KEYS

HIGH_WATER_FOLDER = "_high_water"
COMMIT_MARKER = "_COMMITTED"
SALT_FILE = "_salt"
FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """Files whose columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, where: str) -> None:
    """Refuse a file schema that lacks a declared column or stores it as
    another type. Extra columns are allowed and ignored."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet under a fixed schema, after checking the file footers.

    Every file must hold all declared columns, since Spark reads one that a
    file lacks as NULL. Only footers are read for the check, several at a time,
    and extra stored columns are not returned.
    """
    whole = spark.read.parquet(path)
    check_schema(whole.schema, schema, path)
    files = [unquote(f) for f in whole.inputFiles()]
    if len(files) > 1:
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as readers:
            for file, found in zip(files, readers.map(lambda f: spark.read.parquet(f).schema, files)):
                check_schema(found, schema, file)
    return spark.read.schema(schema).parquet(path)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One snapshot or request log under its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), ALL_TABLES[name])


def write_snapshot(df: DataFrame, path: str, key: str | None = None,
                   high_water: int | None = None) -> None:
    """Write ``df`` as a new snapshot at ``path``, failing if it exists.

    Rows are sorted by ``key`` within each file so that Parquet statistics let
    point lookups skip row groups. For an integer serial key the id high-water
    mark is recorded beside the data: ``high_water`` (kept by the caller from
    the previous mark and any new ids) or else the largest id written, so an
    id freed by a delete is never handed out again.
    """
    out = df.sortWithinPartitions(key) if key else df
    out.write.mode("errorifexists").parquet(path)
    if key is not None and _is_serial(df, key):
        spark = df.sparkSession
        if high_water is None:
            high_water = spark.read.parquet(path).agg(F.max(key)).first()[0] or 0
        (spark.createDataFrame([(int(high_water),)], "high_water bigint").coalesce(1)
         .write.mode("errorifexists").json(f"{path}/{HIGH_WATER_FOLDER}"))


def next_high_water(previous: int, added: DataFrame | None, key: str) -> int:
    """The mark after a batch: the previous mark, raised by any new ids."""
    if added is None:
        return previous
    top = added.agg(F.max(key)).first()[0]
    return previous if top is None else max(previous, int(top))


def _is_serial(df: DataFrame, key: str) -> bool:
    return df.schema[key].dataType.typeName() in ("long", "integer")


def high_water_of(spark: SparkSession, path: str, key: str) -> int:
    """The id high-water mark of a snapshot: the mark recorded beside it, or
    the largest stored id when the snapshot carries none; 0 for an empty
    snapshot."""
    try:
        recorded = (spark.read.schema("high_water bigint").json(f"{path}/{HIGH_WATER_FOLDER}")
                    .agg(F.max("high_water")).first()[0])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        recorded = None
    if recorded is None:
        recorded = spark.read.parquet(path).agg(F.max(key)).first()[0]
    return int(recorded or 0)


def run_salt(spark: SparkSession, run_dir: str) -> str:
    """A random text kept in a run folder from its first use on: values hashed
    with it differ from run to run, can't be guessed, and stay the same when a
    stopped run goes on."""
    path = f"{run_dir}/{SALT_FILE}"
    try:
        return spark.read.text(path).first().value
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    (spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1)
     .write.mode("errorifexists").text(path))
    return spark.read.text(path).first().value


def committed_attempt(spark: SparkSession, run_dir: str) -> str | None:
    """The attempt folder a run committed, or None if it never finished."""
    try:
        row = spark.read.text(f"{run_dir}/{COMMIT_MARKER}").first()
    except AnalysisException:
        return None
    return None if row is None else f"{run_dir}/{row.value}"


def new_attempt(run_dir: str) -> tuple[str, str]:
    """(name, path) of a fresh attempt folder inside a run folder. A stopped
    attempt is left as it is; the next attempt writes beside it."""
    name = f"attempt-{uuid.uuid4().hex}"
    return name, f"{run_dir}/{name}"


def commit_attempt(spark: SparkSession, run_dir: str, name: str) -> None:
    """Mark an attempt as the run's result; written last, once all outputs are."""
    (spark.createDataFrame([(name,)], "value string").coalesce(1)
     .write.mode("errorifexists").text(f"{run_dir}/{COMMIT_MARKER}"))
