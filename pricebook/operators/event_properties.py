"""Profile of JSON properties whose fields differ from event to event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_property_profile(events: DataFrame) -> DataFrame:
    """How many events of each type carry each property, per type of its value, and the sum of numbers.

    ``props`` is parsed once into a variant, so no schema has to be known. Events without properties
    are counted under a NULL property: ``missing`` text, ``invalid`` JSON or JSON that is no object
    (a repeated name counts as invalid), and ``empty`` objects.
    """
    rest = F.try_parse_json(F.concat(F.lit("["), "props", F.lit("]")))
    parsed = events.select("event_type", "props", rest.alias("_list")).withColumn(
        "_json", F.try_variant_get("_list", "$[0]", "variant")
    )
    kind = F.schema_of_variant("_json")
    # The parser stops at the end of a value. Within brackets, text after it is an error or a second
    # element, unless it closes the brackets itself.
    second = F.try_variant_get("_list", "$[1]", "variant")
    braced = F.try_parse_json(F.concat(F.lit('{"props":'), "props", F.lit("}")))
    whole = second.isNull() & (~F.col("props").rlike(r"\}\s*\]") | braced.isNotNull())
    is_object = F.coalesce(kind.startswith("OBJECT") & whole, F.lit(False))
    without = F.when(F.col("props").isNull(), "missing").when(~is_object, "invalid").when(kind == "OBJECT<>", "empty")
    tagged = parsed.select("event_type", "_json", without.alias("_without"))
    bare = tagged.where(F.col("_without").isNotNull()).groupBy("event_type", F.col("_without").alias("value_type")).agg(
        F.count(F.lit(1)).alias("events")
    )
    fields = tagged.where(F.col("_without").isNull()).lateralJoin(
        events.sparkSession.tvf.variant_explode(F.col("_json").outer())
    )
    of_value = F.schema_of_variant("value")
    value_type = (
        F.when(of_value == "VOID", "null").when(of_value == "STRING", "string").when(of_value == "BOOLEAN", "boolean")
        .when(of_value.startswith("ARRAY"), "array").when(of_value.startswith("OBJECT"), "object").otherwise("number")
    )
    number = F.when(value_type == "number", F.try_variant_get("value", "$", "double"))
    found = fields.groupBy("event_type", F.col("key").alias("property"), value_type.alias("value_type")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(number).alias("total")
    )
    return found.unionByName(bare, allowMissingColumns=True).select("event_type", "property", "value_type", "events", "total")
