"""Parse logged responses into records. The JSON is parsed in the JVM, once per read."""

import re
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from docketry.operators.key_sets import KeySet
from docketry.operators.multisets import find_duplicate_values
from docketry.operators.ranking import first_per_key
from docketry.runtime import materialise, repartition_if_few_splits, union_all
from docketry.schema import (
    RAW_METADATA_TYPES,
    RESPONSE_SCHEMA,
    Dataset,
    string_types,
    build_schema,
)
from docketry.sources.protocol import HTTP_OK
from docketry.storage import files

RESOURCE_KEY = ["dataset", "resource_id"]
PAGE_KEY = [*RESOURCE_KEY, "page_offset"]
UNFINISHED_MARKER = "_download/unfinished"

JSON_WHITESPACE = " \t\r\n"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The JSON parser would reformat decimals, exponents and -0. To preserve them, they are quoted and
# wrapped in a random sentinel that will not collide with the contents of a response body.
NUMBER_SENTINEL = uuid4().hex
FRACTION_PREFILTER_PATTERN = (
    rf"[-0-9](?:[.eE][-+0-9eE]++|(?<=-)0)[{JSON_WHITESPACE}]*+[,}}\]]"
)
NEXT_FRACTION_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?:0|-?[1-9][0-9]*+)(?![.eE]))*+)'
    rf"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+)(?=[{JSON_WHITESPACE}]*+[,}}\]])"
)


def read_responses(
    spark: SparkSession, path: str, schema: StructType = RESPONSE_SCHEMA
) -> DataFrame:
    """Read the response log at `path`, repartitioning if needed so parsing uses all cores.

    Until the download finishes, each resource has a marker page at offset -1 with no response.
    """
    paths = [path, f"{path}/{UNFINISHED_MARKER}"]
    paths = paths if files.exists(spark, paths[1]) else paths[:1]
    dfs = (spark.read.schema(schema).parquet(input_path) for input_path in paths)
    return union_all(repartition_if_few_splits(df, "response_id") for df in dfs)


def with_records(responses: DataFrame, record_type: StructType | MapType) -> DataFrame:
    """Add `records`, an array of `record_type` that is null if the response is invalid.

    A valid response has status 200 and a body that is exactly one JSON object or one array of
    objects. All fields are parsed as strings. Non-string values become compact JSON, with numbers
    in their original formatting.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    has_fields = record_type != build_schema()
    body_flags = F.struct(
        (~body.startswith("[") & body.rlike(rf"\A[{JSON_WHITESPACE}]*\{{")).alias(
            "is_lone"
        ),
        (body.rlike(FRACTION_PREFILTER_PATTERN) if has_fields else F.lit(False)).alias(
            "is_wrapped"
        ),
    )
    is_single_object = F.col("is_lone")
    is_wrapped = F.col("is_wrapped")
    wrapped_body = F.regexp_replace(
        body, NEXT_FRACTION_PATTERN, f'$1"{NUMBER_SENTINEL}$2{NUMBER_SENTINEL}"'
    )
    body = F.when(is_wrapped, wrapped_body).otherwise(body)
    array_body = F.when(
        is_single_object, F.concat(F.lit("["), body, F.lit("]"))
    ).otherwise(body)

    # from_json ignores anything after the first value. Wrapping the body in an envelope forces a
    # full parse, so trailing text causes a syntax error or appears as a second page or a third key.
    envelope = F.concat(
        F.lit('{"pages":['), array_body, F.lit(f'],"{NUMBER_SENTINEL}":[]}}')
    )
    envelope_type = MapType(StringType(), ArrayType(ArrayType(record_type)))
    parsed_envelope = F.from_json(envelope, envelope_type, STRICT_JSON_OPTIONS)

    pages = F.get(F.map_values("envelope"), 0)
    records = F.get(pages, 0)
    is_valid = (
        (F.map_keys("envelope") == F.lit(["pages", NUMBER_SENTINEL]))
        & (F.array_size(pages) == 1)
        & ~F.exists(records, F.isnull)
        & (~is_single_object | (F.array_size(records) == 1))
    )
    # Use generators because Spark inlines projections into downstream filters and re-evaluates them.
    parsed = (
        responses.select("*", F.inline_outer(F.array(body_flags)))
        .select("*", F.explode_outer(F.array(parsed_envelope)).alias("envelope"))
        .withColumn("records", F.when(is_valid, records))
    )
    if has_fields:
        unwrapped = F.when(is_wrapped, _strip_number_sentinels(record_type)).otherwise(
            F.col("records")
        )
        parsed = parsed.withColumn("records", unwrapped)
    return parsed.select(*responses.columns, "records")


def with_record_count(responses: DataFrame) -> DataFrame:
    """Replace `body` with `record_count`, which is null if the response is invalid."""
    parsed = with_records(responses, build_schema())
    return parsed.withColumn("record_count", F.array_size("records")).drop(
        "body", "records"
    )


def with_fields(responses: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace `body` with `records` containing only `fields`, all as strings."""
    parsed = with_records(responses, build_schema(**string_types(fields))).drop("body")
    renamed_type = ArrayType(build_schema(**string_types(map(column_for, fields))))
    return parsed.withColumn("records", F.col("records").cast(renamed_type))


def select_first_usable_responses(
    responses: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the earliest valid response for each page, with the `records` added by `parse`.

    A page with no valid response is either omitted or has null `records`. Few pages have multiple
    HTTP 200 responses, so only those are shuffled and sorted for deduplication.
    """
    ok_responses = responses.where(F.col("http_status") == HTTP_OK).withColumn(
        "_page", F.xxhash64(*PAGE_KEY)
    )
    duplicate_keys = KeySet.of(find_duplicate_values(ok_responses, "_page"), "_page")
    duplicates = parse(
        duplicate_keys.matching(ok_responses).withColumn(
            "_sent", F.struct(*responses.columns)
        )
    )
    valid_duplicates = duplicates.where(F.col("records").isNotNull()).select("_sent.*")
    deduplicated = materialise(
        first_per_key(valid_duplicates, PAGE_KEY, [F.col("response_id")])
    )
    return parse(
        duplicate_keys.others(ok_responses).drop("_page").unionByName(deduplicated)
    )


def explode_records(pages: DataFrame) -> DataFrame:
    """Return one row per record with `resource_id`, `page_offset`, position (`place`) and fields."""
    records = pages.select("*", F.posexplode("records").alias("place", "record"))
    return records.select("resource_id", "page_offset", "place", "record.*")


def read_records(
    responses: DataFrame, dataset: Dataset, fields: Sequence[str] | None = None
) -> DataFrame:
    """Read a dataset's records, parsing only `fields` (by default, the declared columns)."""
    dataset_responses = responses.where(F.col("dataset") == dataset.name)
    parse = partial(with_fields, fields=fields or dataset.columns)
    return explode_records(select_first_usable_responses(dataset_responses, parse))


def column_for(key: str) -> str:
    """Return the column name for a record key. Plain lowercase keys are unchanged.

    Keys are case-sensitive and may contain any character, unlike column names. Characters outside
    `[a-z0-9_]` are therefore percent-encoded, and empty or reserved names get a trailing '%'.
    """
    name = re.sub("[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), key)
    return (
        name
        if name[:1] not in ("", "_") and name not in RAW_METADATA_TYPES
        else f"{name}%"
    )


def column_to_record_key(column: str) -> str:
    """Decode a column name to its record key. This is the inverse of `column_for`."""
    return unquote(column.removesuffix("%"))


def _strip_number_sentinels(record_type: StructType | MapType) -> Column:
    """Strip `NUMBER_SENTINEL` from numbers in `records`, and unquote those in nested values."""

    def build_strip_sql(value_sql: str) -> str:
        return f"""regexp_replace({value_sql}, '"?{NUMBER_SENTINEL}(.*?){NUMBER_SENTINEL}"?', '$1')"""

    if isinstance(record_type, MapType):
        return F.expr(
            f"transform(records, r -> transform_values(r, (k, v) -> {build_strip_sql('v')}))"
        )
    names = [f"field{index}" for index in range(len(record_type))]
    positional_type = ArrayType(build_schema(**string_types(names))).simpleString()
    fields_sql = ", ".join(build_strip_sql(f"r.{name}") for name in names)
    stripped = F.expr(
        f"transform(CAST(records AS {positional_type}), r -> struct({fields_sql}))"
    )
    return stripped.cast(ArrayType(record_type))
