"""URL allowlist and blocklist matching, implemented as a sort-merge range join with the DataFrame API.

Reversing a host's labels gives it a common prefix with all its subdomains, and the keys sharing a
prefix form an interval. These intervals are either nested or disjoint, so a sweep line in key order
can track the open ones on a stack. One sweep matches each URL's host to the rule hosts, and a second
matches its path to the rule paths for those hosts. Neither the URLs nor the rules need to fit on one machine.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.llm.joins import salted_left_join
from settlewatch.operators.ordering import with_running_sums
from settlewatch.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Sorts after every valid UTF-8 byte, so appending it to a prefix gives the interval's upper bound.
_LAST_BYTE = b"\xff"
# Sweep event types, in processing order for events with the same key.
_OPEN, _POINT, _CLOSE = range(3)


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``page_id`` and ``url``.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased and any
    port retained. The path extends to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence, with ties going to the longer host, then to
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. A rule without a
    path matches every path. Rules without a host or verdict are ignored.
    """
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed = pages.withColumns({"host": _lower(host), "path": path})
    canonical_rules = _canonicalise_rules(rules)

    distinct_urls = (
        parsed.select("host", "path")
        .distinct()
        .select(F.struct("host", "path").alias("point"))
    )
    rule_hosts = canonical_rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("interval")
    ).distinct()
    host_matches = enclosing_prefixes(
        distinct_urls.withColumn("key", _host_key(F.col("point.host"))), rule_hosts
    )
    rule_matches = enclosing_prefixes(
        host_matches.select(
            "point", F.concat_ws("/", "interval", "point.path").alias("key")
        ),
        canonical_rules.select(
            "interval", F.concat_ws("/", "host_key", "path").alias("key")
        ),
    )
    best_matches = rule_matches.groupBy(F.col("point").alias("key")).agg(
        F.max("interval").alias("winner")
    )
    best_matches = best_matches.select("key", "winner.rule", "winner.verdict")
    joined = salted_left_join(
        parsed, F.struct("host", "path"), best_matches, F.col("page_id")
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def enclosing_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return a (``point``, ``interval``) row for each prefix ``key`` that a point's ``key`` starts with.

    Prefix keys must be unique. Opening an interval at depth ``d`` writes stack slot ``d``, and a point
    reads all slots up to its depth. Events are range-partitioned and swept in parallel, with each
    partition starting from the depth and stack state of the preceding ones. Points with equal keys
    may span multiple partitions.
    """
    key = F.col("key").cast("binary")
    bounds = F.stack(
        F.lit(2), key, F.lit(_OPEN), F.concat(key, F.lit(_LAST_BYTE)), F.lit(_CLOSE)
    ).alias("key", "kind")
    events = prefixes.select("interval", bounds).unionByName(
        points.select("point", key, F.lit(_POINT).alias("kind")),
        allowMissingColumns=True,
    )
    # Range boundaries are sampled, so materialize to give every downstream read the same partitions.
    partitioned = materialize(
        events.repartitionByRange("key", "kind", "point").withColumn(
            "range", F.spark_partition_id()
        )
    )
    depth_deltas = partitioned.withColumn("depth", _POINT - F.col("kind"))
    with_depth = with_running_sums(
        depth_deltas, [], ["key", "kind"], ["depth"], F.col("range")
    )

    is_open = F.col("kind") == _OPEN
    depth = F.col("running_depth")
    slot_accesses = with_depth.filter((F.col("kind") != _CLOSE) & (depth > 0)).select(
        "range",
        "key",
        "kind",
        "point",
        F.when(is_open, F.struct("key", "interval")).alias("entry"),
        F.explode(F.sequence(F.when(is_open, depth).otherwise(1), depth)).alias("slot"),
    )
    preceding_window = (
        Window.partitionBy("slot")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    final_slots = slot_accesses.groupBy("range", "slot").agg(
        F.max("entry").alias("entry")
    )
    initial_slots = final_slots.withColumn(
        "entry", F.max("entry").over(preceding_window)
    )
    fill_window = (
        Window.partitionBy("range", "slot")
        .orderBy("key", "kind")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = slot_accesses.unionByName(
        initial_slots, allowMissingColumns=True
    ).withColumn("entry", F.last("entry", ignorenulls=True).over(fill_window))
    return forward_filled.filter(F.col("kind") == _POINT).select(
        "point", "entry.interval"
    )


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, adding an ``interval`` that sorts the highest-precedence rule last."""
    host = _lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter((host != "") & F.col("verdict").isNotNull())
    deduplicated = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        F.max("verdict").alias("verdict")
    )
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host"),
        rule.alias("rule"),
        "verdict",
    )
    return deduplicated.select(
        _host_key(F.col("host")).alias("host_key"), "path", precedence.alias("interval")
    )


def _host_key(host: Column) -> Column:
    """Reverse the host's labels, e.g. ``www.example.org`` becomes ``org.example.www.``.

    The trailing dot prevents ``example`` from prefix-matching ``examples``.
    """
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
