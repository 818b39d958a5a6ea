"""JSON helpers over Spark's VARIANT type.

Raw JSON is parsed once with ``from_json`` into a struct whose open-ended members are
``VARIANT``. A variant keeps the JSON type of each value, so type checks ("is this an
object", "is mid a string") stay inside the JVM and need no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Options for every from_json call. Passing options also stops Catalyst from narrowing
# the parse schema to the fields a query reads, which would hide bad records.
PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let ``spark`` read objects that repeat a key into variants; the last value counts.

    By default such an object has no variant, so a single repeated key anywhere would make
    a whole message unreadable.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def variant_is_missing(v: Column) -> Column:
    """True when a member is absent (SQL NULL) or a JSON null."""
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def variant_type(v: Column) -> Column:
    """Spark type name of a variant value: STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID."""
    return F.schema_of_variant(v)


def variant_text(v: Column) -> Column:
    """Text of a JSON member: strings as themselves, other values as compact JSON.

    Missing members and JSON nulls give NULL.
    """
    return F.when(variant_is_missing(v), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v))
    )


def variant_array(v: Column) -> Column:
    """The elements of a JSON array as ARRAY<VARIANT>; NULL when the value is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def variant_is_object(v: Column) -> Column:
    """True when the value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def object_member_text(v: Column, name: str) -> Column:
    """Text of one member of a JSON object; values that are not objects have no members."""
    return F.when(variant_is_object(v), variant_text(F.try_variant_get(v, f"$.{name}", "variant")))


def json_object_text(v: Column) -> Column:
    """A JSON object as compact text with null-valued members left out.

    Missing members, JSON nulls and non-objects give NULL.
    """
    as_map = F.try_variant_get(v, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda _k, x: ~F.coalesce(F.is_variant_null(x), F.lit(False)))
    return F.when(variant_is_missing(v), F.lit(None).cast("string")).otherwise(F.to_json(kept))
