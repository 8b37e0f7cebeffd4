"""Allow or block URLs by host, subdomain and path-prefix rules, using a sort-merge range join.

Reversing the labels of ``www.example.com`` gives the key ``com.example.www.``, so a host and its subdomains form a
contiguous key interval. URLs and rules are range-partitioned on the same boundaries and sorted together. A single scan
then tracks the intervals containing the current key on a stack. Neither side is broadcast, so the join scales to
large rule sets.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.reshape import project, filter_not_null
from starwright.session import get_parallelism

ALLOW, BLOCK = "allow", "block"

_RANGES_PER_TASK = 16
_BOUND_BYTES = 512
# Sentinel bytes that sort after every valid UTF-8 byte.
_BEFORE_PATH, _AFTER_PATH = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each row of ``pages (page_id, url)``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path
    runs from the end of the host to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A row of ``rules (host, path, verdict)`` matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest ``rule`` (host plus path) takes precedence, then the longer host, then ``block`` over ``allow``.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a null path match every path, and
    rules with a null host or verdict are ignored. Each page produces one output row, including nulls and duplicates.
    """
    host_and_path = F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^?#]*)", 1)
    urls = project(
        pages,
        page_id=F.col("page_id").cast("bigint"),
        host=_ascii_lower(F.substring_index(host_and_path, "/", 1)),
        path=F.regexp_extract(host_and_path, r"(?s)/.*", 0),
    ).withColumn("key", _host_key(F.col("host")))
    rules = project(
        filter_not_null(rules, "host", "verdict"),
        host=_ascii_lower(F.col("host")),
        path=F.coalesce("path", F.lit("")),
        verdict="verdict",
    )
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.withColumn("key", _host_key(F.col("host")))

    evaluated_urls = (
        _in_ranges(urls, rules)
        .repartition(get_parallelism(pages.sparkSession), "range")
        .sortWithinPartitions("range", "key", F.asc_nulls_last("verdict"))
        .mapInArrow(
            _match_sorted_urls,
            "page_id bigint, host string, path string, rule string, verdict string",
        )
    )
    return evaluated_urls.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Build the reversed-host sort key. The trailing dot stops ``com.example.`` from matching ``com.examples.``."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _in_ranges(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Union URLs and rules, assigning each URL one ``range`` and replicating each rule to every range it could match.

    A host's subdomains sort first, followed by its own URLs in path order. A rule covers all of the former and one
    interval of the latter, so a large site's path rules are co-partitioned with the matching pages instead of being
    replicated to all of the site's ranges.
    """
    host_prefix = F.concat("key", F.lit(_BEFORE_PATH))
    path_key = F.concat(
        host_prefix, F.substring(F.col("path").cast("binary"), 1, _BOUND_BYTES // 2)
    )
    # Salt the key per page so that a heavily skewed URL can be split across ranges.
    salted_key = F.concat(
        path_key,
        F.hex(F.xxhash64("page_id", "path", F.spark_partition_id())).cast("binary"),
    )
    get_range_id = _build_range_partitioner(project(urls, point=salted_key))
    intervals = [
        (F.col("key"), host_prefix),
        (path_key, F.concat(path_key, F.lit(_AFTER_PATH))),
    ]
    covered_ranges = F.array_union(
        *[F.sequence(get_range_id(low), get_range_id(high)) for low, high in intervals]
    )
    replicated_rules = rules.withColumn("range", F.explode(covered_ranges))
    return replicated_rules.unionByName(
        urls.withColumn("range", get_range_id(salted_key)), allowMissingColumns=True
    )


def _build_range_partitioner(partition_keys: DataFrame) -> Callable[[Column], Column]:
    """Return a UDF mapping keys to range ids. Bounds are sampled from ``partition_keys`` and only affect load balance."""
    target_ranges = _RANGES_PER_TASK * get_parallelism(partition_keys.sparkSession)
    sampled = partition_keys.sample(
        target_ranges / max(partition_keys.count(), target_ranges), seed=0
    )
    truncated = sampled.select(F.substring("point", 1, _BOUND_BYTES)).distinct()
    bounds = sorted(bytes(bound) for (bound,) in truncated.take(2 * target_ranges))

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    return get_range_id


class _HostRules:
    """Rules for a single host, indexed by path prefix."""

    def __init__(self, key: bytes, host: str):
        self.key, self._host = key, host
        self._verdicts: dict[str, str] = {}
        self._path_lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self._verdicts[path] = verdict
        self._path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        """Yield ``(rule, verdict)`` for each rule whose path is a prefix of ``path``."""
        for prefix in (path[:length] for length in self._path_lengths):
            if prefix in self._verdicts:
                yield self._host + prefix, self._verdicts[prefix]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules in key order, keeping only the rules of the current host and its parent domains in memory."""
    host_stack: list[_HostRules] = []
    current_range = None
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "verdict")
        )
        for key_range, key, host, path, verdict in zip(*columns):
            if key_range != current_range:
                host_stack, current_range = [], key_range
            while host_stack and not key.startswith(host_stack[-1].key):
                host_stack.pop()
            if verdict is None:
                matches = (
                    match
                    for host_rules in reversed(host_stack)
                    for match in host_rules.fitting(path)
                )
                rule, verdict = max(
                    matches, key=lambda match: len(match[0]), default=(None, None)
                )
                rules.append(rule)
                verdicts.append(verdict)
            else:
                if not host_stack or host_stack[-1].key != key:
                    host_stack.append(_HostRules(key, host))
                host_stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column("rule", pa.array(rules, batch["host"].type))
        yield urls.append_column("verdict", pa.array(verdicts, batch["host"].type))
