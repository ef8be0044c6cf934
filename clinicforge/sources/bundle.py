"""Import of an older install's JSON export (one row object per line).

Payloads are parsed into ``map<string,string>`` so a key that is present
with a null value can be told from an absent key: a present key overwrites
the stored column (null included), an absent key keeps it. Values are then
cast to the declared column types; text that does not parse becomes NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicforge.functions.sequence import assign_ids, request_chunk
from clinicforge.functions.text import strip
from clinicforge.schemas import TABLE_SCHEMAS

IMPORTED_TABLES = ["patients", "appointments", "holters", "service_orders", "doctors", "doctor_notes", "users",
                   "audit_log"]
COLUMN_DEFAULTS = {"doctor_notes": {"note_type": "diagnosis"}}


def parse_text(value: Column, data_type: T.DataType) -> Column:
    """Cast exported text to a column type; dates may be unpadded, timestamps end in +00 or +00:00 (UTC)."""
    s = strip(value)
    if isinstance(data_type, T.DateType):
        day = F.regexp_extract(s, r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})$", 1)
        return F.when(day != "", F.try_to_date(day, "yyyy-M-d"))
    if isinstance(data_type, T.TimestampNTZType):
        bare = F.regexp_replace(F.regexp_replace(s, r"(Z|[+-]00(:?00)?)$", ""), "T", " ")
        return bare.try_cast("timestamp_ntz")
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        return s.try_cast(data_type)
    return value


def bundle_rows(bundle: DataFrame, table: str) -> DataFrame:
    """The bundle's lines for one table: ``id`` parsed, ``_m`` the key map, newest line per id."""
    lines = (bundle.where(F.col("table_name") == table)
             .select("line_no", F.from_json("payload", "map<string,string>").alias("_m"))
             .where(F.col("_m").isNotNull()))
    lines = lines.withColumn("id", parse_text(F.col("_m")["id"], T.LongType()))
    return (lines.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by("_m", "line_no").alias("_m"), F.max("line_no").alias("line_no")))


def upsert_by_id(target: DataFrame, bundle: DataFrame, table: str) -> DataFrame:
    """Next version of ``target`` after upserting the bundle's rows for ``table`` by id.

    The newest line per id wins; present keys overwrite, absent keys keep
    the stored value; new ids take their keys and NULL (or the column's
    default) elsewhere.
    """
    schema = TABLE_SCHEMAS[table]
    incoming = bundle_rows(bundle, table).select(F.col("id").alias("_id"), "_m")
    joined = target.join(incoming, target["id"] == incoming["_id"], "full")
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(F.coalesce(F.col("id"), F.col("_id")).alias("id"))
            continue
        has = F.map_contains_key(F.col("_m"), F.lit(f.name))
        parsed = parse_text(F.col("_m")[f.name], f.dataType)
        new_value = parsed
        if f.name in defaults:
            new_value = F.when(has, parsed).otherwise(F.lit(defaults[f.name]))
        value = (F.when(F.col("_id").isNull(), F.col(f.name))
                 .when(F.col("id").isNull(), new_value)
                 .when(has, parsed).otherwise(F.col(f.name)))
        cols.append(value.cast(f.dataType).alias(f.name))
    return joined.select(*cols)


def import_bundle(bundle: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Upsert every imported table (never sessions) and return the next versions."""
    return {name: upsert_by_id(tables[name], bundle, name) for name in IMPORTED_TABLES if name in tables}


def preview_import(bundle: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """What importing the bundle would add, change and erase in each table and column; no table is changed.

    Each table meets its newest lines once, and all columns are compared in that pass. A column counts only where the
    line has its key, as an absent key keeps the stored value. Columns that no line has give no row.
    """
    parts = []
    for name, table in tables.items():
        fields = TABLE_SCHEMAS[name].fields
        live = table.select(F.col("id").alias("_id"), F.struct(*[f.name for f in fields]).alias("_old"))
        rows = bundle_rows(bundle, name).join(live, F.col("id") == F.col("_id"), "left")
        counts = []
        for f in fields:
            has, new = F.map_contains_key("_m", F.lit(f.name)), parse_text(F.col("_m")[f.name], f.dataType)
            differs = has & F.col("_id").isNotNull() & ~new.eqNullSafe(F.col("_old")[f.name])
            counts.append(F.struct(F.lit(f.name).alias("column_name"), F.count_if(has).alias("lines"), F.count_if(has & F.col("_id").isNull()).alias("added"),
                                   F.count_if(differs).alias("changed"), F.count_if(differs & new.isNull()).alias("erased")))
        parts.append(rows.agg(F.array(*counts).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.union, parts).where("lines > 0").drop("lines")


def _latest_by(bundle: DataFrame, table: str, key: Column, name: str) -> DataFrame:
    lines = (bundle.where(F.col("table_name") == table)
             .select("line_no", F.from_json("payload", "map<string,string>").alias("_m"))
             .where(F.col("_m").isNotNull()))
    keyed = lines.withColumn(name, key).where(F.col(name).isNotNull())
    return keyed.groupBy(name).agg(F.max_by("_m", "line_no").alias("_m"), F.max("line_no").alias("line_no"))


def _keep_or_take(col: str, data_type: T.DataType) -> Column:
    has = F.map_contains_key(F.col("_m"), F.lit(col))
    return F.when(F.col("_m").isNotNull() & has, parse_text(F.col("_m")[col], data_type)).otherwise(F.col(col))


def roster_sync(users: DataFrame, bundle: DataFrame) -> DataFrame:
    """Next version of users after synchronising accounts from the bundle by username.

    Existing accounts keep id, creation time and password and take role,
    branch and doctor link from their newest line (absent keys keep the old
    value); unseen usernames are added with ids above every existing id, in
    line order, active.
    """
    latest = _latest_by(bundle, "users", strip(F.col("_m")["username"]), "username")
    existing = users.join(latest, "username", "left").select(
        "id", "username", "password_hash",
        *[_keep_or_take(c, TABLE_SCHEMAS["users"][c].dataType).alias(c) for c in ["role", "branch", "doctor_name"]],
        "active", "created_at")
    fresh = latest.join(users.select("username"), "username", "left_anti")
    base = users.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    fresh = (assign_ids(fresh.crossJoin(base), [F.col("line_no"), F.col("username")],
                        request_chunk(F.col("line_no")), F.col("_base"), "id")
             .select("id", "username", F.lit(None).cast("string").alias("password_hash"),
                     *[parse_text(F.col("_m")[c], T.StringType()).alias(c) for c in ["role", "branch", "doctor_name"]],
                     F.lit(1).alias("active"),
                     parse_text(F.col("_m")["created_at"], T.TimestampNTZType()).alias("created_at")))
    return existing.unionByName(fresh)


def add_missing_doctors(doctors: DataFrame, bundle: DataFrame) -> DataFrame:
    """Doctors after adding names from the bundle that are not registered yet."""
    latest = _latest_by(bundle, "doctors", F.col("_m")["name"], "name")
    fresh = latest.join(doctors.select("name"), "name", "left_anti")
    base = doctors.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    fresh = (assign_ids(fresh.crossJoin(base), [F.col("line_no"), F.col("name")],
                        request_chunk(F.col("line_no")), F.col("_base"), "id")
             .select("id", "name", F.col("_m")["specialty"].alias("specialty"),
                     F.coalesce(parse_text(F.col("_m")["active"], T.IntegerType()), F.lit(1)).alias("active")))
    return doctors.select("id", "name", "specialty", "active").unionByName(fresh)


def backfill_specialties(doctors: DataFrame, bundle: DataFrame) -> DataFrame:
    """Fill NULL or '' specialties from the newest bundle line with a specialty for that name."""
    lines = (bundle.where(F.col("table_name") == "doctors")
             .select("line_no", F.from_json("payload", "map<string,string>").alias("_m"))
             .select("line_no", F.col("_m")["name"].alias("name"), F.col("_m")["specialty"].alias("_spec"))
             .where(F.col("_spec").isNotNull() & (F.col("_spec") != "") & F.col("name").isNotNull()))
    latest = lines.groupBy("name").agg(F.max_by("_spec", "line_no").alias("_spec"))
    missing = F.col("specialty").isNull() | (F.col("specialty") == "")
    return (doctors.join(latest, "name", "left")
            .select("id", "name", F.when(missing & F.col("_spec").isNotNull(), F.col("_spec"))
                    .otherwise(F.col("specialty")).alias("specialty"), "active"))


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Bring rows of an older column set to the table's declared schema.

    Columns the rows lack become NULL (``note_type`` takes its default),
    text values are cast to the declared types, and extra columns are dropped.
    """
    defaults = COLUMN_DEFAULTS.get(table, {})
    cols = []
    for f in TABLE_SCHEMAS[table].fields:
        if f.name in df.columns:
            value = parse_text(F.col(f.name).cast("string"), f.dataType)
            if f.name in defaults:
                value = F.coalesce(value, F.lit(defaults[f.name]))
        else:
            value = F.lit(defaults.get(f.name))
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_bundle_file(spark, path: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Read a ``{table: [row, ...]}`` JSON bundle into one DataFrame per table (never sessions).

    Every value is read as text and conformed to the declared schema; an
    absent table is empty and an absent key is NULL. A single JSON document
    cannot be split, so this is an import format for bundles of modest size.
    """
    names = [t for t in (tables or IMPORTED_TABLES) if t != "sessions"]

    def row_type(t: str) -> T.ArrayType:
        return T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in TABLE_SCHEMAS[t].fields]))

    schema = T.StructType([T.StructField(t, row_type(t)) for t in names])
    doc = spark.read.schema(schema).option("multiLine", True).json(path)
    return {t: conform_schema(doc.select(F.inline(F.coalesce(F.col(t), F.array().cast(row_type(t))))), t)
            for t in names}
