"""Survey operators: parsing, validation reasons, typed tables, decoding,
map text, the flat survey line and the latest answers per user.

Each file is one small JSON document, so every operator is a row-wise
expression over the parsed VARIANT; per-user picks are ``max_by``
aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.functions import surveys as S
from wearlytics.functions.paths import file_name_of, user_of_path
from wearlytics.functions.times import parse_whole_seconds

REASONS = ["bad_name", "not_json", "missing_field", "bad_value"]


def kind_from_name(path: str = "path") -> Column:
    name = file_name_of(path)
    return (F.when(name.startswith("health_"), F.lit(S.HEALTH))
            .when(name.startswith("app_"), F.lit(S.APP)))


def answered_at(path: str = "path") -> Column:
    """Name text between the first '_' and the first '.', read as whole seconds."""
    name = file_name_of(path)
    between = F.substring_index(F.substring(name, F.instr(name, "_") + 1, F.length(name)), ".", 1)
    return F.when(F.instr(name, "_") > 0, parse_whole_seconds(between))


def parse_surveys(files: DataFrame, valid_folders_only: bool = True) -> DataFrame:
    """Per file: user, kind by name, answered_at, the document, validity and
    the first reason of rejection (bad_name, not_json, missing_field,
    bad_value)."""
    df = files.withColumn("user_uuid", user_of_path("path"))
    if valid_folders_only:
        df = df.where(F.col("user_uuid").isNotNull())
    doc = F.col("_doc")
    kind = F.col("kind")
    missing = F.when(kind == S.APP, ~S.has_all_fields(doc, S.APP)) \
        .otherwise(~S.has_all_fields(doc, S.HEALTH))
    bad = F.when(kind == S.APP, ~S.values_ok(doc, S.APP)) \
        .otherwise(~S.values_ok(doc, S.HEALTH))
    reason = (F.when(kind.isNull(), F.lit("bad_name"))
              .when(doc.isNull(), F.lit("not_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_value")))
    out = (df.withColumn("kind", kind_from_name())
           .withColumn("answered_at", answered_at())
           .withColumn("_doc", S.parse_document(F.col("content")))
           .withColumn("reason", reason)
           .withColumn("valid", F.col("reason").isNull()))
    # Later row filters stay above a generator.  Below it, each would carry
    # its own copies of the parse, one for every field that it checks.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def survey_kind(files: DataFrame) -> DataFrame:
    """Kind from content alone: health when valid as health, else app when
    valid as app, else null."""
    doc = S.parse_document(F.col("content"))
    return files.select("path", F.when(S.is_valid(doc, S.HEALTH), F.lit(S.HEALTH))
                        .when(S.is_valid(doc, S.APP), F.lit(S.APP)).alias("kind"))


def _typed(parsed: DataFrame, kind: str) -> DataFrame:
    doc = F.col("_doc")
    s = S._spec(kind)
    cols = [F.col("user_uuid"), F.col("path"), F.col("answered_at")]
    cols += [S.string_of(doc, n).alias(n) for n in s["enums"]]
    cols += [F.try_variant_get(doc, f"$.{n}", "double").alias(n) for n in s["numbers"]]
    cols += [F.try_variant_get(doc, f"$.{n}", "map<string,boolean>").alias(n) for n in s["bool_maps"]]
    cols += [F.try_variant_get(doc, f"$.{n}", "map<string,double>").alias(n) for n in s["number_maps"]]
    cols += [S.string_of(doc, n).alias(n) for n in s["strings"]]
    cols += [S.string_of(doc, n).alias(n) for n in s["opt_strings"]
             if n not in S.PERSONAL_FIELDS]
    cols += [F.try_variant_get(doc, f"$.{n}", "boolean").alias(n) for n in s["opt_bools"]]
    return parsed.where(F.col("valid") & (F.col("kind") == kind)).select(*cols)


def app_surveys(parsed: DataFrame) -> DataFrame:
    """Typed valid app surveys; personal free-text fields are not carried."""
    return _typed(parsed, S.APP)


def health_surveys(parsed: DataFrame) -> DataFrame:
    """Typed valid health surveys."""
    return _typed(parsed, S.HEALTH)


def rejects(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("user_uuid", "path", "kind", "reason")


def without_personal(parsed: DataFrame) -> DataFrame:
    """App answers with the personal fields set to null."""
    doc = F.col("_doc")
    return parsed.select("path", "user_uuid", "answered_at",
                         S.string_of(doc, "shirtComfort").alias("shirtComfort"),
                         S.string_of(doc, "vibrationIs").alias("vibrationIs"),
                         *[F.lit(None).cast("string").alias(n) for n in S.PERSONAL_FIELDS])


def enum_ordinals(parsed: DataFrame) -> DataFrame:
    """One row per valid app survey and enum field: value and ordinal (-1
    when the value contains 'na')."""
    doc = F.col("_doc")
    rows = F.array(*[F.struct(F.lit(n).alias("field"), S.string_of(doc, n).alias("value"),
                              F.array(*[F.lit(x) for x in dom]).alias("_dom"))
                     for n, dom in S.APP_ENUMS.items()])
    return (parsed.where(F.col("valid") & (F.col("kind") == S.APP))
            .select("path", F.inline(rows))
            .select("path", "field", "value",
                    F.when(F.col("value").contains("na"), F.lit(-1))
                    .otherwise(F.array_position("_dom", F.col("value")) - 1)
                    .cast("int").alias("ordinal")))


def _label(value: Column, labels: list[str]) -> Column:
    idx = F.when(S.is_integer(value), F.variant_get(value, "$", "bigint"))
    table = F.array(*[F.lit(x) for x in labels])
    in_range = (idx >= 0) & (idx < len(labels))
    return F.coalesce(F.when(in_range, F.get(table, idx.cast("int"))), F.lit("-"))


def range_labels(parsed: DataFrame) -> DataFrame:
    """Age, weight and height range labels of valid health surveys."""
    doc = F.col("_doc")
    return (parsed.where(F.col("valid") & (F.col("kind") == S.HEALTH))
            .select("path",
                    _label(S.value_of(doc, "age"), S.age_labels()).alias("age_label"),
                    _label(S.value_of(doc, "weight"), S.weight_labels()).alias("weight_label"),
                    _label(S.value_of(doc, "bodyHeight"), S.height_labels()).alias("height_label")))


def left_right_label(value: Column) -> Column:
    """Left/right scale value (VARIANT) -> label; non-integers are Na."""
    idx = F.when(S.is_integer(value), F.variant_get(value, "$", "bigint"))
    expr = F.when(F.lit(False), F.lit(None))
    for k, label in S.LEFT_RIGHT_LABELS.items():
        expr = expr.when(idx == k, F.lit(label))
    return expr.otherwise(F.lit(S.LEFT_RIGHT_OTHER))


def left_right(parsed: DataFrame) -> DataFrame:
    """One row per valid health survey and pain-side key with its label."""
    m = F.try_variant_get(F.col("_doc"), "$.ifBackpainWhereLR", "map<string,variant>")
    return (parsed.where(F.col("valid") & (F.col("kind") == S.HEALTH))
            .select("path", F.explode(m).alias("place", "_v"))
            .select("path", "place", F.variant_get("_v", "$", "double").alias("value"),
                    left_right_label(F.col("_v")).alias("label")))


def _entries_text(m: Column, key_fn, value_fn) -> Column:
    entries = F.transform(F.map_entries(m), lambda e: F.struct(
        key_fn(e["key"]).alias("k"), value_fn(e["value"]).alias("v")))
    text = F.transform(F.array_sort(entries),
                       lambda e: F.concat(F.lit("\t"), e["k"], F.lit(": "), e["v"]))
    return F.coalesce(F.array_join(text, "\n"), F.lit(""))


def _capitalised(k: Column) -> Column:
    return F.concat(F.upper(F.substring(k, 1, 1)), F.substring(k, 2, F.length(k)))


def _bool_text(v: Column) -> Column:
    return F.variant_get(v, "$", "boolean").cast("string")


def map_text(doc: Column, name: str) -> Column:
    """A survey map as sorted '\\tkey: value' lines."""
    m = F.try_variant_get(doc, f"$.{name}", "map<string,variant>")
    if name == "ifBackpainWhereLR":
        return _entries_text(m, _capitalised, left_right_label)
    if name == "ifBackpainWhere":
        return _entries_text(m, _capitalised, _bool_text)
    return _entries_text(m, lambda k: k, _bool_text)


MAP_FIELDS = {S.APP: list(S.APP_BOOL_MAPS),
              S.HEALTH: list(S.HEALTH_BOOL_MAPS)[:1] + list(S.HEALTH_NUMBER_MAPS)
              + list(S.HEALTH_BOOL_MAPS)[1:]}


def map_texts(parsed: DataFrame) -> DataFrame:
    """One row per valid survey and map field with its text."""
    doc = F.col("_doc")
    out = None
    for kind, fields in MAP_FIELDS.items():
        rows = F.array(*[F.struct(F.lit(n).alias("field"), map_text(doc, n).alias("text"))
                         for n in fields])
        part = (parsed.where(F.col("valid") & (F.col("kind") == kind))
                .select("path", F.inline(rows)))
        out = part if out is None else out.unionByName(part)
    return out


def _field_text(survey: str, name: str) -> Column:
    doc = F.col(f"{survey}._doc")
    if name in S.APP_BOOL_MAPS or name in S.HEALTH_BOOL_MAPS or name in S.HEALTH_NUMBER_MAPS:
        return map_text(doc, name)
    if name in S.APP_NUMBERS or name in S.HEALTH_NUMBERS:
        return S.number_text(F.col(f"{survey}.content"), name)
    return F.coalesce(S.string_of(doc, name), F.lit("-"))


def flat_header() -> str:
    """Header of the flat survey line: its 41 field names."""
    return ";".join(S.FLAT_APP_FIELDS + S.FLAT_HEALTH_FIELDS)


def latest_valid(parsed: DataFrame, *kinds: str) -> DataFrame:
    """Per user and kind the valid document with the greatest answered_at
    (ties: greatest path), in a column named by the kind; null without one.

    Both kinds are picked in one aggregate over all rows.
    """
    def pick(kind: str) -> Column:
        wanted = F.col("valid") & (F.col("kind") == kind)
        return F.max_by(F.struct("path", "content", "_doc"),
                        F.when(wanted, F.struct("answered_at", "path"))).alias(kind)
    return parsed.groupBy("user_uuid").agg(*(pick(k) for k in kinds))


def flat_lines(parsed: DataFrame, hidden: tuple[str, ...] = ()) -> DataFrame:
    """One flat line per user pairing the latest valid app and health survey.

    Fields named in ``hidden`` are '-'.
    """
    latest = latest_valid(parsed, S.APP, S.HEALTH)
    fields = [F.lit("-") if n in hidden else _field_text(kind, n)
              for kind, names in ((S.APP, S.FLAT_APP_FIELDS), (S.HEALTH, S.FLAT_HEALTH_FIELDS)) for n in names]
    line = F.concat_ws(";", *fields)
    line = F.replace(F.replace(F.replace(line, F.lit("\n"), F.lit(" | ")),
                               F.lit("\t"), F.lit(" ")), F.lit('"'), F.lit(""))
    return (latest.where(F.col(S.APP).isNotNull() & F.col(S.HEALTH).isNotNull())
            .select("user_uuid", F.col(f"{S.APP}.path").alias("app_path"),
                    F.col(f"{S.HEALTH}.path").alias("health_path"), line.alias("line")))


def benefit_vs_score(parsed: DataFrame, summary: DataFrame) -> DataFrame:
    """Users grouped by their latest app survey's deviceBenefit: number of
    users and plain mean of their average score."""
    latest = latest_valid(parsed, S.APP).where(F.col(S.APP).isNotNull()).select(
        "user_uuid", S.string_of(F.col(f"{S.APP}._doc"), "deviceBenefit").alias("deviceBenefit"))
    return (latest.join(summary.select("user_uuid", "average_score"), "user_uuid")
            .groupBy("deviceBenefit")
            .agg(F.count(F.lit(1)).alias("n_users"),
                 F.avg("average_score").alias("mean_average_score")))
