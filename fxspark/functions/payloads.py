"""Strict parsing of response bodies, each a single JSON array of observation objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Read fields as variants, because a string field would coerce the number 7 to the string "7".
_OBJECT_SCHEMA = "struct<base: variant, date: variant, quote: variant, rate: variant>"
_ENVELOPE_SCHEMA = f"values array<array<{_OBJECT_SCHEMA}>>, malformed string"
# Without this session config, a duplicate key in a nested object invalidates the entire body.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def body_sentinel(body: Column) -> Column:
    """Return the SHA-256 digest of `body`, a sentinel that the body itself can't contain."""
    return F.sha2(body, 256)


def parse_body(body: Column, sentinel: Column) -> Column:
    """Parse `body` into the envelope expected by `body_objects`.

    ``from_json`` ignores trailing content and coerces a single object to a one-element array. To
    detect both cases, the body is parsed between two marker arrays containing `sentinel`. A
    malformed body that escapes its position in the envelope can't forge the markers.
    """
    marker = F.concat(F.lit('[{"base":"'), sentinel, F.lit('"}]'))
    envelope = F.concat(
        F.lit('{"values":['), marker, F.lit(","), body, F.lit(","), marker, F.lit("]}")
    )
    return F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON)


def body_objects(parsed: Column, sentinel: Column) -> Column:
    """Return the objects in a parsed body, or null unless it was exactly one array of objects."""
    start_marker, objects, end_marker = (
        F.get(parsed["values"], index) for index in range(3)
    )
    is_valid = parsed["malformed"].isNull() & (F.array_size(parsed["values"]) == 3)
    for marker in (start_marker, end_marker):
        is_valid &= _json_text(F.get(marker, 0)["base"]) == sentinel
    return F.when(is_valid & F.forall(objects, lambda item: item.isNotNull()), objects)


def as_observation(item: Column, index: Column) -> Column:
    """Build a typed struct with a 1-based ordinal. Fields of the wrong JSON type become null."""
    return F.struct(
        (index + 1).alias("ordinal"),
        _json_text(item["base"]).alias("base"),
        _json_text(item["date"]).alias("date"),
        _json_text(item["quote"]).alias("quote"),
        _json_number(item["rate"]).alias("rate"),
    )


def _json_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _json_number(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
