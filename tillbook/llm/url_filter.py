"""Match URLs against allowlists and blocklists of any size, without a join.

Rules are stored in shard files as a sorted array of 64-bit digests alongside the full rule text. Tasks memory-map
the shards, so all workers on a machine share one copy and only the memory pages that a lookup touches are loaded.

URLs are never truncated, and duplicate rows get the same result. Additional columns pass through unless an output
column of the same name overwrites them. Empty input produces empty output.
"""

from __future__ import annotations

import math
import shutil
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tillbook.functions.columns import derive_columns, named
from tillbook.llm.frames import SLICE_BYTES, with_arrow_columns
from tillbook.sinks.files import TaskFolder
from tillbook.sinks.folders import Folder
from tillbook.workspace import materialize_table, new_temp_path

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "'://([^/?#]*)([^?#]*)'"


@dataclass(frozen=True)
class RuleIndex:
    """The location of the rule shards and the metadata needed to generate a URL's lookup keys."""

    folder: str
    shard_count: int
    longest_host: int
    path_lengths: tuple[int, ...]

    def judge(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> list[tuple[str, bool] | None]:
        """Return each URL's longest matching rule and whether it blocks, or None. Block rules win ties."""
        lookups = [
            (row, key)
            for row, url in enumerate(zip(hosts, paths))
            for key in self._keys(*url)
        ]
        best_matches = [None] * len(hosts)
        matches = [
            (len(lookups[i][1]), is_blocked, *lookups[i])
            for i, is_blocked in self._find([key for _, key in lookups])
        ]
        for _, is_blocked, row, rule in sorted(matches):
            best_matches[row] = rule, is_blocked
        return best_matches

    def _keys(self, host: str, path: str) -> Iterator[str]:
        """Yield lookup keys: the host and each parent domain, combined with each path prefix of an indexed length."""
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        domain = f".{host}"[-self.longest_host - 1 :]
        while domain := domain.partition(".")[2]:
            for prefix in prefixes:
                yield domain + prefix

    def _find(self, keys: list[str]) -> Iterator[tuple[int, bool]]:
        """Yield the index and block flag of each key that matches a rule, comparing text to resolve hash collisions."""
        digests = _digests(keys)
        key_array = pa.array(keys, pa.large_string())
        for shard_id, shard in self._shards.items():
            shard_digests = shard["digest"].to_numpy()
            key_indices = np.flatnonzero(digests % self.shard_count == shard_id)
            positions = np.searchsorted(shard_digests, digests[key_indices])
            while len(key_indices):
                same_digest = (positions < len(shard_digests)) & (
                    shard_digests.take(positions, mode="clip") == digests[key_indices]
                )
                key_indices = key_indices[same_digest]
                positions = positions[same_digest]
                same_text = pc.equal(
                    shard["rule"].take(positions), key_array.take(key_indices)
                ).to_numpy(zero_copy_only=False)
                yield from zip(
                    key_indices[same_text].tolist(),
                    shard["blocks"].take(positions[same_text]).to_pylist(),
                )
                key_indices = key_indices[~same_text]
                positions = positions[~same_text] + 1

    @cached_property
    def _shards(self) -> dict[int, pa.RecordBatch]:
        folder = TaskFolder(self.folder)
        return {
            shard_id: pa.ipc.open_file(
                pa.memory_map(self._on_this_machine(folder, name))
            ).get_batch(0)
            for shard_id in range(self.shard_count)
            if folder.exists(name := _shard_name(shard_id))
        }

    def _on_this_machine(self, folder: TaskFolder, name: str) -> str:
        """Return a local path to the shard. Remote files cannot be memory-mapped, so they are cached on the executor."""
        if path := folder.mounted_path(name):
            return path
        cache = TaskFolder(
            Path(SparkFiles.getRootDirectory(), self.folder.rpartition("/")[2])
            .absolute()
            .as_uri()
        )
        if not cache.exists(name):
            with folder.open(name) as src, cache.creating(name) as dst:
                shutil.copyfileobj(src, dst)
        return cache.mounted_path(name)


def build_index(rules: DataFrame, rules_per_shard: int = 1_000_000) -> RuleIndex:
    """Build an index of `rules` (`host`, `path`, `verdict`) in the shared folder, using one task per shard.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. A null path matches every
    URL on the host, and rules without a host are ignored. Any verdict other than `allow` blocks, as do conflicting
    rules.
    """
    spark = rules.sparkSession
    normalized_path = "CASE WHEN nvl(path, '') = '' THEN '' WHEN startswith(path, '/') THEN path ELSE '/' || path END"
    deduplicated_df = materialize_table(
        rules.filter("host != ''")
        .groupBy(*named(host=_ascii_lower("host"), path=normalized_path))
        .agg(*named(blocks=f"some(verdict IS DISTINCT FROM '{ALLOW}')"))
    )
    rule_count, max_host_length, path_lengths = deduplicated_df.selectExpr(
        "count(*)", "nvl(max(length(host)), 0)", "collect_set(length(path))"
    ).first()
    folder = Folder(spark, new_temp_path(spark, "url-rules")).uri
    index = RuleIndex(
        folder,
        max(1, math.ceil(rule_count / rules_per_shard)),
        max_host_length,
        tuple(sorted(path_lengths)),
    )
    keyed_df = deduplicated_df.selectExpr("host || path AS rule", "blocks")
    hashed_df = with_arrow_columns(
        keyed_df,
        lambda texts: {"digest": _digests(texts.to_pylist())},
        ["rule"],
        "digest bigint",
    )
    shards = derive_columns(
        hashed_df, shard=f"pmod(digest, {index.shard_count})"
    ).groupBy("shard")
    shards.applyInArrow(
        lambda shard: _write_shard(folder, shard), "shard bigint"
    ).count()
    return index


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest matching `rule`, and its `verdict` (`default` if none matches).

    The host is everything between the first :// and the next /, ? or #, with ASCII letters lowercased. If the URL
    is null or has no ://, host and path are empty and no rule matches. Rows are classified independently.
    """
    parsed_df = derive_columns(
        pages,
        host=_ascii_lower(f"regexp_extract(nvl(url, ''), {_HOST_AND_PATH}, 1)"),
        path=f"regexp_extract(nvl(url, ''), {_HOST_AND_PATH}, 2)",
    )
    # The number of lookup keys per host scales with the number of distinct path lengths, so shrink slices to match.
    slice_bytes = SLICE_BYTES // max(1, len(index.path_lengths))
    match_rules = partial(_match_rules, index, default)
    return with_arrow_columns(
        parsed_df,
        match_rules,
        ["host", "path"],
        "rule string, verdict string",
        slice_bytes,
    )


def _match_rules(
    index: RuleIndex, default: str, hosts: pa.Array, paths: pa.Array
) -> dict:
    matches = index.judge(hosts.to_pylist(), paths.to_pylist())
    return {
        "rule": [match and match[0] for match in matches],
        "verdict": [
            (BLOCK if match[1] else ALLOW) if match else default for match in matches
        ],
    }


def _write_shard(folder: str, rules: pa.Table) -> pa.Table:
    sorted_rules = (
        rules.select(["digest", "rule", "blocks"]).sort_by("digest").combine_chunks()
    )
    with TaskFolder(folder).creating(_shard_name(rules["shard"][0].as_py())) as stream:
        with pa.ipc.new_file(stream, sorted_rules.schema) as writer:
            writer.write_table(sorted_rules)
    return rules.select(["shard"])[:1]


def _shard_name(number: int) -> str:
    return f"shard-{number:05d}.arrow"


def _digests(keys: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh64_intdigest(key.encode()) for key in keys), np.uint64, len(keys)
    ).view(np.int64)


def _ascii_lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
