"""The latest state of every aircraft and the questions asked of it.

State is one row per aircraft key, taken whole from the key's winning message:
the one with the greatest (timestamp, topic, partition, offset).  Keys never
expire.  The store keeps each aircraft as a hash of seven named fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfeed.functions.codec import VALUE_FIELDS
from skyfeed.functions.text import decimal_or_null
from skyfeed.functions.time import HOUR_MS, epoch_ms, floor_ms
from skyfeed.operators.aggregate import latest_per_key, top_per_group
from skyfeed.operators.messages import RECENCY

# Hash field names used by the store, in the order of the state columns.
HASH_FIELDS = ("latitude", "longitude", "altitude", "speed", "aircraftModel",
               "origin", "destination")
HASH_TO_COLUMN = dict(zip(HASH_FIELDS, VALUE_FIELDS))
VIEW_COLUMNS = ("key", "latitude", "longitude", "speed", "model", "origin", "destination")


def state_of(accepted: DataFrame) -> DataFrame:
    """Latest state per key from accepted messages.  Columns: key, the seven
    fields, timestamp, topic, partition, offset, n_messages."""
    return latest_per_key(accepted, ["key"], list(RECENCY), list(VALUE_FIELDS),
                          count_as="n_messages")


def state_rows(state: DataFrame) -> DataFrame:
    """State in its published shape: key, seven fields, timestamp, n_messages."""
    return state.select("key", *VALUE_FIELDS, "timestamp", "n_messages")


def view(state: DataFrame) -> DataFrame:
    """The dashboard view: altitude dropped, the model field renamed."""
    return state.select(*_view_columns())


def _view_columns() -> list[Column]:
    return [F.col("key"), F.col("latitude"), F.col("longitude"), F.col("speed"),
            F.col("aircraft_model").alias("model"), F.col("origin"), F.col("destination")]


def _recency_desc() -> list[Column]:
    return [F.col(c).desc() for c in RECENCY]


def most_recent(state: DataFrame, n: int = 8, order: tuple[str, ...] = RECENCY) -> DataFrame:
    """The ``n`` most recently updated aircraft (fewer if there are fewer), in
    the view's columns; rank 1 is the oldest of them, ``n`` the newest."""
    head = state.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    # The window runs over at most n rows.
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(*_view_columns(), "rank")


def focus_position(recent: DataFrame) -> DataFrame:
    """The map marker: the rank-1 row of ``most_recent`` with numeric position."""
    return (recent.where(F.col("rank") == 1)
                  .select("key", decimal_or_null(F.col("latitude")).alias("lat"),
                          decimal_or_null(F.col("longitude")).alias("lng")))


def recent_per_model(state: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most recently updated aircraft of each model."""
    top = top_per_group(state, ["aircraft_model"], _recency_desc(), n)
    return top.select("aircraft_model", "rank", "key", "timestamp")


def json_export(state: DataFrame) -> DataFrame:
    """Every aircraft as one JSON object of its seven view attributes."""
    v = view(state)
    return v.select("key", F.to_json(F.struct(*[F.col(c) for c in VIEW_COLUMNS]),
                                     {"ignoreNullFields": "false"}).alias("json"))


def hash_rows(state: DataFrame) -> DataFrame:
    """State as store hash entries: seven (key, field, value) rows per key."""
    pairs = F.array(*[F.struct(F.lit(h).alias("field"), F.col(c).alias("value"))
                      for h, c in HASH_TO_COLUMN.items()])
    return state.select("key", F.inline(pairs))


def lookup(requests: DataFrame, state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each request with the state of exactly its key, or null attributes.

    An equi-join on the key: a null key matches nothing.  A key asked very
    often is split across tasks by adaptive skew-join handling.  ``keep``
    names request columns to carry along."""
    v = view(state).withColumn("found", F.lit(True))
    joined = requests.join(v, "key", "left")
    return joined.select("request_id", "requested_at", "key",
                         F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                         *VIEW_COLUMNS[1:], *keep)


def lookup_as_of(requests: DataFrame, messages: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Each request with the state its key had at ``requested_at``: the latest
    message of exactly that key up to then, and its age.

    Requests and messages of a key are ordered together in buckets of time, so
    a busy key is spread over many tasks.  A request before its bucket's first
    message takes the last message of the buckets before."""
    message = F.struct(*RECENCY, *VALUE_FIELDS)
    asked = requests.select("key", F.col("requested_at").alias("at"), "request_id",
                            F.lit(None).cast(messages.select(message).schema[0].dataType)
                            .alias("message"))
    told = messages.select("key", F.col("timestamp").alias("at"),
                           F.lit(None).cast("bigint").alias("request_id"), message.alias("message"))
    events = asked.unionByName(told).withColumn("bucket", floor_ms(epoch_ms(F.col("at")), bucket_ms))
    # A message at the very time of a request still counts for it.
    within = Window.partitionBy("key", "bucket").orderBy(
        "at", F.col("request_id").isNotNull(), "message").rowsBetween(Window.unboundedPreceding, 0)
    answers = (events.withColumn("message", F.last("message", ignorenulls=True).over(within))
               .where(F.col("request_id").isNotNull()))
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.groupBy("key", "bucket").agg(F.max("message").alias("newest"))
               .select("key", "bucket", F.last("newest", ignorenulls=True).over(before).alias("earlier")))
    found = F.col("answer").isNotNull()
    age = F.floor((F.unix_micros("requested_at") - F.unix_micros("answer.timestamp")) / 1000)
    return (answers.join(earlier, ["key", "bucket"], "left")
            .select("request_id", F.col("at").alias("requested_at"), "key",
                    F.coalesce("message", "earlier").alias("answer"))
            .select("request_id", "requested_at", "key", found.alias("found"),
                    "answer.latitude", "answer.longitude", "answer.speed",
                    F.col("answer.aircraft_model").alias("model"), "answer.origin",
                    "answer.destination", age.alias("age_ms")))


def scan_store(entries: DataFrame) -> DataFrame:
    """Aircraft hashes of a store dump, one state row per key.

    Known hash fields only; repeated rows count once; of several distinct
    values of one field the greatest text wins; null values are ignored."""
    rows = entries.where((F.col("kind") == "hash") & F.col("field").isin(*HASH_FIELDS)
                         & F.col("value").isNotNull())
    aggs = [F.max(F.when(F.col("field") == h, F.col("value"))).alias(c)
            for h, c in HASH_TO_COLUMN.items()]
    return rows.groupBy("key").agg(*aggs)


def validate_store(entries: DataFrame) -> DataFrame:
    """Keys whose entries break the aircraft hash layout, with what is wrong."""
    known = F.col("field").isin(*HASH_FIELDS)
    entry = entries.dropDuplicates(["key", "kind", "field", "value"])
    per_field = entry.groupBy("key", "field").agg(
        F.collect_set("kind").alias("kinds"),
        F.count_distinct("value").alias("n_values"),
        F.max((F.col("value") == F.lit("")).cast("int")).alias("has_empty"),
        F.max(F.col("kind") == F.lit("hash")).alias("in_hash"))
    per_key = per_field.groupBy("key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("kinds"),
        F.collect_set(F.when(known & (F.col("n_values") > 0), F.col("field"))).alias("_present"),
        F.array_sort(F.collect_set(F.when(~known, F.col("field")))).alias("unknown_fields"),
        F.count(F.when(known & (F.col("n_values") >= 2), 1)).alias("n_conflicts"),
        F.coalesce(F.sum("has_empty"), F.lit(0)).cast("bigint").alias("n_empty"),
        F.count(F.when(F.col("field").isNotNull() & (F.col("n_values") == 0), 1))
         .alias("n_null"),
        F.max("in_hash").alias("_has_hash"))
    missing = F.filter(F.array(*[F.lit(h) for h in HASH_FIELDS]),
                       lambda f: ~F.array_contains(F.col("_present"), f))
    out = per_key.withColumn(
        "missing_fields",
        F.when(F.col("_has_hash"), missing).otherwise(F.array().cast("array<string>")))
    bad = ((F.col("kinds") != F.array(F.lit("hash"))) | (F.size("missing_fields") > 0)
           | (F.size("unknown_fields") > 0) | (F.col("n_conflicts") > 0)
           | (F.col("n_empty") > 0) | (F.col("n_null") > 0))
    return out.where(bad).select("key", "kinds", "missing_fields", "unknown_fields",
                                 "n_conflicts", "n_empty", "n_null")


def diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per key in either state: added, removed, changed or unchanged, with the
    names of the differing fields (nulls compare equal)."""
    o = old.select("key", *[F.col(c).alias(f"o_{c}") for c in VALUE_FIELDS],
                   F.lit(True).alias("_old"))
    n = new.select("key", *[F.col(c).alias(f"n_{c}") for c in VALUE_FIELDS],
                   F.lit(True).alias("_new"))
    j = o.join(n, "key", "full")
    names = F.filter(F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c))
                               for c in VALUE_FIELDS]), lambda x: x.isNotNull())
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
               .when(F.col("_new").isNull(), F.lit("removed"))
               .when(F.size(names) > 0, F.lit("changed"))
               .otherwise(F.lit("unchanged")))
    empty = F.array().cast("array<string>")
    return j.select("key", change.alias("change"),
                    F.when(both, names).otherwise(empty).alias("changed_fields"))


def compare_stored(state: DataFrame, stored: DataFrame) -> DataFrame:
    """Per key of either side its fields as ``stored``, and in ``differing`` the
    names of those that are not exactly the state's (all if one side lacks the
    key)."""
    expected = state.select("key", F.struct(*VALUE_FIELDS).alias("expected"))
    actual = stored.select("key", F.struct(*VALUE_FIELDS).alias("actual"))
    one_side = F.col("expected").isNull() | F.col("actual").isNull()
    differing = F.array_compact(F.array(*[
        F.when(one_side | ~F.col(f"expected.{c}").eqNullSafe(F.col(f"actual.{c}")), F.lit(c))
        for c in VALUE_FIELDS]))
    return expected.join(actual, "key", "full").select("key", "actual.*", differing.alias("differing"))


def upsert(prior: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh state into prior state, the fresh row winning per key.
    Columns: key, seven fields, source (``topic`` or ``store``)."""
    p = prior.select("key", *[F.col(c).alias(f"p_{c}") for c in VALUE_FIELDS])
    f = fresh.select("key", *[F.col(c).alias(f"f_{c}") for c in VALUE_FIELDS],
                     F.lit(True).alias("_fresh"))
    j = p.join(f, "key", "full")
    has_fresh = F.col("_fresh").isNotNull()
    cols = [F.when(has_fresh, F.col(f"f_{c}")).otherwise(F.col(f"p_{c}")).alias(c)
            for c in VALUE_FIELDS]
    return j.select("key", *cols,
                    F.when(has_fresh, F.lit("topic")).otherwise(F.lit("store")).alias("source"))


def traffic_by_destination(state: DataFrame) -> DataFrame:
    """Aircraft currently heading to each destination, per model."""
    return (state.groupBy("destination", "aircraft_model")
                 .agg(F.count(F.lit(1)).alias("n_aircraft")))


def _squeeze(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def unmatched(lookups: DataFrame, state: DataFrame) -> DataFrame:
    """Keys that found nothing, with the state key they would have found after
    trimming white space and ignoring case (if exactly one)."""
    misses = (lookups.where(~F.col("found")).groupBy("key")
              .agg(F.count(F.lit(1)).alias("n_requests")))
    near = (state.select(_squeeze(F.col("key")).alias("_norm"), F.col("key").alias("_skey"))
            .groupBy("_norm").agg(F.count(F.lit(1)).alias("n_near"),
                                  F.min("_skey").alias("_one")))
    j = misses.withColumn("_norm", _squeeze(F.col("key"))).join(near, "_norm", "left")
    return j.select("key", "n_requests",
                    F.when(F.col("n_near") == 1, F.col("_one")).alias("near_key"),
                    F.coalesce(F.col("n_near"), F.lit(0)).cast("bigint").alias("n_near"))


def hit_rate(lookups: DataFrame) -> DataFrame:
    """Per client and hour: requests, hits and their ratio."""
    return (lookups.groupBy("client", F.date_trunc("hour", "requested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count(F.when(F.col("found"), 1)).alias("n_found"))
            .withColumn("hit_rate", (F.col("n_found") / F.col("n_requests")).cast("double")))



def change_feed(messages: DataFrame, hour_bucket: Column | None = None) -> DataFrame:
    """Messages that alter their key's seven fields: the key's first message
    and every one whose fields differ from the previous message's (in
    (timestamp, topic, partition, offset) order).  change_no counts them."""
    from skyfeed.operators.sequence import ordered_steps

    m = messages.select("key", *RECENCY, F.struct(*VALUE_FIELDS).alias("_fields"))
    order = list(RECENCY)
    steps = ordered_steps(m, ["key"], order, ["_fields"], bucket=hour_bucket)
    flagged = steps.withColumn(
        "_change", (F.col("prev__fields").isNull()
                    | ~F.col("_fields").eqNullSafe(F.col("prev__fields"))).cast("int"))
    changes = flagged.where(F.col("_change") == 1).drop("seq", "prev__fields", "_fields")
    numbered = ordered_steps(changes, ["key"], order, [], bucket=hour_bucket,
                             seq_as="change_no")
    return numbered.select("key", "topic", "partition", "offset", "timestamp", "change_no")
