"""Round-trip digests for verifying that formatted conversations match their source."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from tillbook.llm.chat_templates import parse_instructions, unescape
from tillbook.llm.frames import map_rows
from tillbook.operators.relational import union_all

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
    "rewrites_history boolean"
)


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests per `conv_id` from `format_conversations` output rendered with `render_instructions`.

    `turns_sha256` covers each parsed turn's role and text, each followed by a line feed. `loss_chars` and
    `loss_sha256` cover the unescaped text under the loss mask. Only multi-segment conversations are shuffled:
    hashing is sequential, so their segments must stream through a single task in order.
    """
    columns = ["conv_id", "formatted", "loss_mask", "first_rewrite"]
    schema = f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    segmented_df = (
        formatted_df.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return union_all(
        map_rows(df.select(columns), _digest_conversations, schema)
        for df in (formatted_df.filter("whole"), segmented_df)
    )


def _digest_conversations(segments: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        totals = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
            "rewrites_history": False,
        }
        for segment in conv_segments:
            text = segment["formatted"]
            turns = parse_instructions(text)
            loss_text = "".join(
                unescape(text[span["start"] : span["end"]])
                for span in segment["loss_mask"]
            )
            turns_digest.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
            )
            loss_digest.update(loss_text.encode())
            totals["n_turns"] += len(turns)
            totals["loss_chars"] += len(loss_text)
            totals["formatted_chars"] += len(text)
            totals["rewrites_history"] |= segment["first_rewrite"] is not None
        yield totals | {
            "turns_sha256": turns_digest.hexdigest(),
            "loss_sha256": loss_digest.hexdigest(),
        }
