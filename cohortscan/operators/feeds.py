"""How regularly each practice's records arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.text import fold_key

# Days are numbered from this one, so that every date has a positive number.
FIRST_DAY = "0001-01-01"


def days_of(bucket: Column | str, bits: Column | str) -> Column:
    """The day numbers that a bitmap holds, ascending; ``bucket`` numbers bitmaps from 1."""
    b, bitmap = (F.col(c) if isinstance(c, str) else c for c in (bucket, bits))
    size = F.octet_length(bitmap)
    octets = F.split(F.hex(bitmap), r"(?<=\G..)")

    def held(octet: Column, i: Column) -> Column:
        value = F.conv(octet, 16, 10).cast("int")
        bit = lambda k: F.when(F.getbit(value, F.lit(k)) == 1, ((b - 1) * size + i) * 8 + k + 1)
        return F.when(octet != "00", F.array(*[bit(k) for k in range(8)]).cast("array<int>"))

    return F.array_compact(F.flatten(F.array_compact(F.transform(octets, held))))


def feed_gaps(records: DataFrame, patients: DataFrame, details: DataFrame) -> DataFrame:
    """Per practice: the days on which records of its patients were loaded, and the longest time without.

    Returns practice_id, load_days, first_load, last_load, longest_gap (days from one load day to
    the next) with its gap_start, the earliest if several are as long, and silent_days, from
    last_load to the latest load of all. A practice without records has zero load days and nulls.
    Practice codes match ignoring case, accents and trailing blanks.

    Records are reduced to one row per patient and load day before they meet the registrations.
    Each practice's days then gather in bitmaps of a few kilobytes, which tasks fill on their own and merge
    by bitwise or, so neither a large practice nor a long history makes a large group.
    """
    number = F.datediff("load_day", F.lit(FIRST_DAY).cast("date")) + 1
    loads = records.select("patid", F.to_date("loaded_at").alias("load_day")).distinct()
    latest = records.agg(F.to_date(F.max("loaded_at"))).first()[0]
    listed = patients.where(F.col("gpcode").isNotNull()).select("patid", "gpcode").distinct()
    per_code = loads.join(listed, "patid").withColumn("n", number).groupBy("gpcode", F.bitmap_bucket_number("n").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("n")).alias("bits")
    )
    folded = details.select("practice_id", fold_key("practice_id").alias("_k"))
    merged = per_code.withColumn("_k", fold_key("gpcode")).join(folded, "_k").groupBy("practice_id", "bucket").agg(
        F.bitmap_or_agg("bits").alias("bits")
    )
    days = merged.groupBy("practice_id").agg(F.array_sort(F.flatten(F.collect_list(days_of("bucket", "bits")))).alias("days"))

    date = lambda n: F.date_add(F.lit(FIRST_DAY).cast("date"), n - 1)
    each = F.sequence(F.lit(1), F.size("days") - 1)
    gaps = F.transform(each, lambda i: F.struct((F.get("days", i) - F.get("days", i - 1)).alias("gap"), (-F.get("days", i - 1)).alias("before")))
    read = days.select(
        "practice_id",
        F.size("days").cast("long").alias("load_days"),
        date(F.array_min("days")).alias("first_load"),
        date(F.array_max("days")).alias("last_load"),
        F.when(F.size("days") > 1, F.array_max(gaps)).alias("_gap"),
    )
    return details.select("practice_id").join(read, "practice_id", "left").select(
        "practice_id", F.coalesce("load_days", F.lit(0)).alias("load_days"), "first_load", "last_load",
        F.col("_gap.gap").alias("longest_gap"), date(-F.col("_gap.before")).alias("gap_start"),
        F.datediff(F.lit(latest).cast("date"), "last_load").alias("silent_days"),
    )
