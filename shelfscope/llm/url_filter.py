"""Match captured URLs against blocklists and allowlists as of each page's fetch time.

A list is a change log of entries. `rule` is a domain with an optional path prefix, and also matches
subdomains and subpaths. `action` is `block`, `allow` or `remove`, and takes effect at `listed_at`.
The optional `expires_at` column sets an entry's expiry time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    lead,
    least,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    try_url_decode,
    unix_micros,
    when,
)

from shelfscope.functions.dates import utc_date
from shelfscope.llm.corpus import with_computed_column
from shelfscope.operators.core.frames import unique_column_name
from shelfscope.operators.core.skew import salted_join, row_hash
from shelfscope.storage.scratch import materialize

# In ascending precedence, used to break ties between entries with the same rule and timestamp.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path up to a query or fragment.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^\s/?#:]+)(?::[0-9]*)?(/[^?#]*?)?\s*+(?:[?#]|$)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[0-9.]+)$"
# Times are in microseconds. Bucket width grows by a factor of 16 from one time scale to the next.
_FOREVER = 1 << 59
_SCALE_BITS = 4
_COARSEST_BITS = 60


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to `rule`, `action`, `valid_from` and `valid_to` (null if open-ended).

    An entry is valid from `listed_at` (inclusive) until its expiry or the rule's next entry
    (exclusive), so a rule's intervals never overlap. Rules are normalised like URLs. Entries
    without a host, a known action or a timestamp are dropped, as are duplicates.
    """
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    host = _extract_host(col("rule"))
    path = _path(col("rule"))
    valid_entries = entries.select(
        concat(host, array_join(array_prepend(path, ""), "/")).alias("rule"),
        col("listed_at").cast("timestamp").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("precedence"),
            expiry.isNull().alias("is_open"),
            expiry.cast("timestamp").alias("expiry"),
            "action",
        ).alias("entry"),
    ).filter("rule IS NOT NULL AND valid_from IS NOT NULL AND entry.precedence > 0")
    changes = valid_entries.groupBy("rule", "valid_from").agg(
        F.max("entry").alias("entry")
    )
    return (
        _with_next_change(materialize(changes, "list-changes"))
        .withColumn("valid_to", least("next_change", "entry.expiry"))
        .select("rule", "entry.action", "valid_from", "valid_to")
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `verdict` and `kept` by matching each `url` against the rules active at `fetched_at`.

    The matching rule with the longest host, then the longest path, takes precedence. It is added as
    `matched_rule` with its `valid_from` and `valid_to`. The verdict is its action, or `unlisted` if
    no rule matches. `kept` is false only for blocked captures. Matching ignores the scheme, user,
    port, query, fragment and host case, and percent-decodes the path.

    A capture gets `no_host` if its host cannot be parsed and `no_time` if it has no timestamp; both
    are kept. Duplicate rows get the same verdict, empty input gives empty output, and an empty list
    blocks nothing. Result columns replace input columns of the same name.
    """
    key_col, salt_col, match_col = (
        unique_column_name(name, captures) for name in ("capture", "lot", "match")
    )
    fetched_at = unix_micros(col("fetched_at").cast("timestamp"))
    capture = struct("url", fetched_at.alias("instant"))
    distinct_captures = captures.select(capture.alias("capture")).distinct()
    most_specific = F.max(
        struct("specificity", "rule", "action", "valid_from", "valid_to")
    )
    best_matches = (
        _join_active_rules(
            distinct_captures,
            materialize(
                _with_time_scale(build_validity_intervals(entries)), "intervals"
            ),
        )
        .groupBy(col("capture").alias(key_col))
        .agg(most_specific.alias(match_col))
    )
    df = captures.withColumns({key_col: capture, salt_col: row_hash()})
    df = salted_join(df, best_matches, key_col, [salt_col], "left")

    verdict = (
        when(_extract_host(col("url")).isNull(), "no_host")
        .when(fetched_at.isNull(), "no_time")
        .otherwise(coalesce(col(match_col)["action"], lit("unlisted")))
    )
    result_cols = {
        "verdict": verdict,
        "kept": verdict != "block",
        "matched_rule": col(match_col)["rule"],
        "valid_from": col(match_col)["valid_from"],
        "valid_to": col(match_col)["valid_to"],
    }
    return df.withColumns(result_cols).drop(key_col, salt_col, match_col)


def _with_next_change(changes: DataFrame) -> DataFrame:
    """Add `next_change`, partitioning by rule and day to avoid skew from long rule histories."""
    dated = changes.withColumn("day", utc_date("valid_from"))
    days = dated.groupBy("rule", "day").agg(F.min("valid_from").alias("opening"))
    next_day = lead("opening").over(Window.partitionBy("rule").orderBy("day"))
    same_day = lead("valid_from").over(
        Window.partitionBy("rule", "day").orderBy("valid_from")
    )
    joined = dated.join(days.withColumn("next_day", next_day), ["rule", "day"])
    return joined.withColumn("next_change", coalesce(same_day, "next_day"))


def _with_time_scale(intervals: DataFrame) -> DataFrame:
    """Assign each interval the finest time scale that guarantees it spans at most two buckets."""
    start = unix_micros("valid_from")
    end = coalesce(unix_micros("valid_to"), lit(_FOREVER))
    scale = least(
        ceil(log2(end - start) / _SCALE_BITS) * _SCALE_BITS, lit(_COARSEST_BITS)
    )
    return intervals.withColumns(
        {"start": start, "end": end, "scale": scale.cast("int")}
    )


def _join_active_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join captures to rules using an equi-join on rule, time scale and time bucket.

    An interval is longer than 1/16 of its bucket width, so a capture joins at most 17 intervals per
    rule and scale, regardless of the length of the rule's history.
    """

    def join_key(bucket: Column) -> Column:
        return struct("rule", "scale", bucket.alias("cell"))

    def time_bucket(micros: Column) -> Column:
        return call_function("shiftright", micros, col("scale"))

    fetched_at = col("capture.instant")
    scales = intervals.select("rule", "scale").distinct()
    candidates = _explode_candidate_rules(
        captures.filter(fetched_at.isNotNull()), intervals
    )
    probes = salted_join(candidates, scales, "rule", ["capture"])
    probes = probes.select(
        "capture", "specificity", join_key(time_bucket(fetched_at)).alias("slot")
    )
    buckets = sequence(time_bucket(col("start")), time_bucket(col("end") - 1))
    bucketed_intervals = intervals.withColumn("cell", explode(buckets)).withColumn(
        "slot", join_key(col("cell"))
    )
    joined = salted_join(
        materialize(probes, "probes"), bucketed_intervals, "slot", ["capture"]
    )
    return joined.filter((col("start") <= fetched_at) & (fetched_at < col("end")))


def _explode_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each capture into its candidate rules, up to the list's max host and path depth."""
    parts = split("rule", "/")
    max_depths = intervals.agg(
        F.max(size(split(parts[0], r"\."))), F.max(size(parts) - 1)
    )
    max_labels, max_segments = (lit(depth or 0) for depth in max_depths.first())

    url = col("capture.url")
    host = col("host")
    n_labels = col("n_labels")
    df = with_computed_column(captures, "host", _extract_host(url)).filter(
        host.isNotNull()
    )
    n_host_labels = size(split(host, r"\."))
    suffix_lengths = sequence(
        lit(1), greatest(least(n_host_labels, max_labels), lit(1))
    )
    lengths = when(host.rlike(_IP_ADDRESS_PATTERN), array(n_host_labels)).otherwise(
        suffix_lengths
    )
    df = with_computed_column(df, "path", _path(url)).withColumn(
        "n_labels", explode(lengths)
    )
    depths = sequence(lit(0), least(size("path"), max_segments))
    domain = call_function("substring_index", host, lit("."), -n_labels)
    return df.withColumn("n_segments", explode(depths)).select(
        "capture",
        concat_ws("/", domain, F.slice("path", 1, col("n_segments"))).alias("rule"),
        struct("n_labels", "n_segments").alias("specificity"),
    )


def _extract_host(url: Column) -> Column:
    return nullif(btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(".")), lit(""))


def _path(url: Column) -> Column:
    """Return the non-empty segments of a URL's path."""
    raw_path = regexp_extract(url, _URL_PATTERN, 2)
    decoded = try_url_decode(replace(raw_path, lit("+"), lit("%2B")))
    return array_remove(split(coalesce(decoded, raw_path), "/"), "")
