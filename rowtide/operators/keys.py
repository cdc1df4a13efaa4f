"""Message keys rebuilt from row images, with their JSON types."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.json import decoded_text


def _member(value: Column, name: str) -> Column:
    """A member's JSON text; ``null`` where it is absent."""
    return F.coalesce(F.to_json(F.try_variant_get(value, f"$['{name}']", "variant")), F.lit("null"))


def _by_table(tables: dict[str, list[str]], made) -> Column:
    """``made(key columns)`` of each row's table; NULL for other tables."""
    out = F.lit(None)
    for name, columns in tables.items():
        out = F.when(F.col("table_name") == name, made(columns)).otherwise(out)
    return out


def with_image_key(changes: DataFrame, keys: dict[str, list[str]], out: str = "image_key") -> DataFrame:
    """Add the key that each change's row image has, as compact JSON.

    ``keys`` lists the key columns of each table, in the order they are written.
    Values keep their JSON types: the image, new or else old, is parsed again
    as VARIANT for the key members only.
    """
    whole = F.try_parse_json(decoded_text("value"))
    envelope = F.coalesce(F.try_variant_get(whole, "$.payload", "variant"), whole)
    image = F.when(F.col("after").isNotNull(), F.try_variant_get(envelope, "$.after", "variant")).otherwise(F.try_variant_get(envelope, "$.before", "variant"))

    def written(columns: list[str]) -> Column:
        parts = [F.concat(F.lit(json.dumps(c) + ":"), _member(F.col("_image"), c)) for c in columns]
        return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))

    return changes.select("*", image.alias("_image")).select(*changes.columns, _by_table(keys, written).alias(out))


def key_conflicts(changes: DataFrame, keys: dict[str, list[str]]) -> DataFrame:
    """Changes whose message key is not the key of their row image.

    Keys agree if they have the same members with equal values of the same JSON
    type, in any order.  A missing key, or one that is no object, never agrees.
    Adds ``message_key`` (the key as it came) and ``image_key``.
    """
    own, image = F.try_parse_json(F.col("row_key")), F.try_parse_json(F.col("image_key"))

    def same(columns: list[str]) -> Column:
        members = F.sort_array(F.json_object_keys("row_key")) == F.array(*[F.lit(c) for c in sorted(columns)])
        for c in columns:
            members = members & (_member(own, c) == _member(image, c))
        return members

    compared = with_image_key(changes, keys).withColumn("message_key", decoded_text("key"))
    return compared.where(F.col("image_key").isNotNull() & ~F.coalesce(_by_table(keys, same), F.lit(False)))
