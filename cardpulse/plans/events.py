"""Application events with the properties of their JSON text as typed columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.session import state_folder
from cardpulse.sources.tables import read_table


def whole_number(props: Column, field: str) -> Column:
    """A field of JSON text as a bigint (``value``), and whether the text can be read (``readable``).

    Readable are null and JSON objects that lack the field or hold null or a whole number of
    bigint's range there. The JSON's own types decide: a number in quotes or with a
    fraction isn't whole.
    """
    # the parser ignores what follows a complete value, so the text is read as part of an object that must go on
    text = F.concat(F.lit('{"props":'), F.coalesce(props, F.lit("{}")), F.lit(',"text complete":true}'))

    def read(parsed: Column) -> Column:
        def kind(path: str) -> Column:
            return F.coalesce(F.schema_of_variant(F.try_variant_get(parsed, path, "variant")), F.lit("VOID"))

        return F.struct(F.try_variant_get(parsed, f"$.props.{field}", "bigint").alias("value"),
                        ((kind("$['text complete']") == "BOOLEAN") & kind("$.props").startswith("OBJECT")
                         & kind(f"$.props.{field}").isin("BIGINT", "VOID")).alias("readable"))

    return F.get(F.transform(F.array(F.try_parse_json(text)), read), F.lit(0))  # so that each text is parsed once


def event_properties(spark: SparkSession, root: str, aside: str | None = None) -> DataFrame:
    """Every readable event with its property ``k``; the other rows are written to ``aside`` as they are."""
    events = read_table(spark, root, "events")
    k = whole_number(F.col("props"), "k")
    events.filter(~k["readable"]).write.parquet(aside or state_folder(spark, "quarantine", f"events-{uuid.uuid4().hex}"))
    return events.filter(k["readable"]).select("event_id", "ts", "user_id", "event_type", "value", k["value"].alias("k"))
