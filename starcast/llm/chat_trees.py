"""Pack conversations as prefix trees so that shared turns are trained on only once.

Sorting conversations by their turns orders them as a depth-first traversal of their prefix tree. A
single pass therefore emits each shared turn once, as a *segment* of a *pack*. Each token keeps its
position id from its own conversation and attends causally to its segment and that segment's
``ancestors``, so the model computes the same outputs as it would on each conversation separately.

A frequent prefix, such as a common system prompt, produces a tree too large for one task. Its
branches are hash-partitioned into groups of bounded size, each of which repeats the prefix.

The shuffle that collects a conversation's turns assigns it a default (``home``) group by hashing its id.
It is packed there if it has no shared prefix, or only one common enough to occur many times in every
default group. Turn hashes identify the other conversations, and only those are reshuffled by branch.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, takewhile

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lead,
    length,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.chat_template import encode_turn, escape_turn, parse_turns, unescape
from starcast.llm.settings import with_text_settings
from starcast.llm.words import Batches
from starcast.operators.skew import skew_join
from starcast.sources.storage import materialize, release

PACK_TOKENS = 16_384
GROUP_BYTES = 1 << 20
# A prefix is common if its conversations exceed both this fraction of all bytes and the size of one group.
_COMMON_PREFIX_FRACTION = 0.05
_TURN_OVERHEAD = 32
_TOKENS_PER_BATCH = 1 << 18

_INTERVAL_SCHEMA = "start int, end int"
_PACK_SCHEMA = (
    "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    f"segments array<struct<{_INTERVAL_SCHEMA}, ancestors array<struct<{_INTERVAL_SCHEMA}>>, n_conversations int>>, "
    "conversations array<struct<conv_id {id_type}, last_segment int>>"
)


@with_text_settings
def pack_conversations(
    turns: DataFrame,
    tokenizer: tiktoken.Encoding,
    pack_tokens: int = PACK_TOKENS,
    learn_to_stop: bool = False,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Pack ``conv_id, turn, role, text`` rows into ``input_ids, position_ids, loss_mask, segments, conversations``.

    A segment holds a turn's token range (end-exclusive), the ranges of its ancestors and the number
    of conversations sharing it, which a trainer can use as a loss weight. The loss mask is true for
    assistant text and, with ``learn_to_stop``, its end token. A pack may contain several trees and is
    limited to ``pack_tokens``; a longer conversation gets an oversized pack and is never truncated.

    Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate rows are kept. Null
    roles and texts become empty strings. Rows with a null id form one conversation. Other columns are
    ignored, and empty input produces no packs.
    """
    escaped_turn = escape_turn(col("role"), col("text"))
    keyed_turns = turns.select(
        struct("conv_id").alias("id"), "turn", escaped_turn.alias("said")
    )
    conversations = _group_conversations(keyed_turns, group_bytes).sortWithinPartitions(
        "group", "turns", "id"
    )

    schema = StructType.fromDDL(
        _PACK_SCHEMA.format(id_type=turns.schema["conv_id"].dataType.simpleString())
    )
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(tokenizer)
    arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        buffer = []
        n_tokens = 0
        for _, group in groupby(rows, lambda row: row["group"]):
            for pack in _build_packs(
                group,
                partial(encode_turn, tokenizer_bc.value, learn_to_stop=learn_to_stop),
                pack_tokens,
            ):
                buffer.append(vars(pack))
                n_tokens += len(pack.input_ids)
                if n_tokens >= _TOKENS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_tokens = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return conversations.select("group", "id.conv_id", "turns").mapInArrow(
        pack_partition, schema
    )


def unpack_conversations(packs: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last segment attends to.

    Returns ``conv_id``, the ``formatted`` text, the original ``turns (role, text)``, and ``loss_texts``:
    the unescaped text of each run of tokens where the loss mask is true.
    """
    id_type = (
        packs.schema["conversations"]
        .dataType.elementType["conv_id"]
        .dataType.simpleString()
    )
    decode = partial(
        _decode_packs, tokenizer=packs.sparkSession.sparkContext.broadcast(tokenizer)
    )
    schema = f"conv_id {id_type}, formatted string, loss_texts array<string>"
    return (
        packs.drop("position_ids")
        .mapInArrow(decode, schema)
        .select(
            "conv_id",
            "formatted",
            parse_turns(col("formatted")).alias("turns"),
            transform("loss_texts", unescape).alias("loss_texts"),
        )
    )


def conversation_digests(packs: DataFrame, tokenizer: tiktoken.Encoding) -> DataFrame:
    """Compute sizes and SHA-256 digests for auditing each conversation in ``packs`` against its source.

    ``turns_sha256`` hashes the newline-terminated roles and texts; ``loss_sha256`` hashes the text included in the loss.
    """
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = array_join("loss_texts", "")
    return unpack_conversations(packs, tokenizer).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )


def _group_conversations(keyed_turns: DataFrame, group_bytes: int) -> DataFrame:
    """Return ``group, id, turns`` for each conversation, with each group co-located in one partition."""
    nodes = materialize(_build_prefix_nodes(keyed_turns))
    (total_bytes,) = nodes.where("depth = 1").agg(zeroifnull(F.sum("bytes"))).first()
    reassignments = _find_group_reassignments(
        nodes,
        group_bytes,
        common_bytes=max(group_bytes, _COMMON_PREFIX_FRACTION * total_bytes),
    )
    release(nodes)

    default_group = pmod(
        xxhash64("id"), lit(max(1, math.ceil(total_bytes / group_bytes)))
    )
    partitioned = (
        keyed_turns.unionByName(reassignments, allowMissingColumns=True)
        .withColumn("home", default_group)
        .repartition("home")
    )
    sortable_turn = when(
        col("said").isNotNull(), struct(col("turn").isNull(), "turn", "said")
    )
    conversations = partitioned.groupBy("home", "id").agg(
        sort_array(collect_list(sortable_turn))["said"].alias("turns"),
        F.max("group").alias("group"),
    )
    in_default_group = conversations.where("group IS NULL").select(
        col("home").alias("group"), "id", "turns"
    )
    reassigned = conversations.where("group IS NOT NULL").select("group", "id", "turns")
    return in_default_group.union(reassigned.repartition("group"))


def _build_prefix_nodes(keyed_turns: DataFrame) -> DataFrame:
    """Return each turn's prefix tree ``node`` hash, outgoing ``branch`` hash and conversation size."""
    turn_bytes = octet_length("said.text") + _TURN_OVERHEAD
    hashed_turns = keyed_turns.select(
        "id", "turn", xxhash64("said").alias("step"), turn_bytes.alias("bytes")
    )
    turn_window = Window.partitionBy("id").orderBy(asc_nulls_last("turn"), "step")
    return hashed_turns.withColumn("depth", row_number().over(turn_window)).select(
        "id",
        "depth",
        bit_xor(xxhash64("depth", "step"))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("node"),
        coalesce(lead("step").over(turn_window), xxhash64("id")).alias("branch"),
        F.sum("bytes").over(Window.partitionBy("id")).alias("bytes"),
    )


def _find_group_reassignments(
    nodes: DataFrame, group_bytes: int, common_bytes: float
) -> DataFrame:
    """Return ``id, group`` for conversations to reassign. A branch of up to ``group_bytes`` goes to a single group."""
    node_weights = nodes.groupBy("node").agg(
        F.sum("bytes").alias("weight"), count("*").alias("n_conversations")
    )
    shared_nodes = materialize(
        node_weights.where("n_conversations > 1").drop("n_conversations")
    )
    n_groups = ceil(col("weight") / group_bytes)
    split_depth = when((col("depth") == 1) | (n_groups > 1), col("depth"))
    group = max_by(xxhash64("node", pmod("branch", n_groups)), split_depth).alias(
        "group"
    )
    candidates = (
        skew_join(nodes, (shared_nodes, "node"))
        .groupBy("id")
        .agg(group, F.min("weight").alias("lightest"))
    )
    reassignments = materialize(
        candidates.where(col("lightest") <= common_bytes).drop("lightest")
    )
    release(shared_nodes)
    return reassignments


class _Pack:
    """Builder for one pack. ``path`` holds the segment indices of the most recently added conversation."""

    def __init__(self) -> None:
        self.input_ids = []
        self.position_ids = []
        self.loss_mask = []
        self.segments = []
        self.conversations = []
        self.path = []

    def add(
        self, conv_id: object, encoded_turns: list[tuple[list, list]], n_shared: int
    ) -> None:
        del self.path[n_shared:]
        for tokens, mask in encoded_turns[n_shared:]:
            self._add_segment(tokens, mask)
        for segment_index in self.path:
            self.segments[segment_index]["n_conversations"] += 1
        self.conversations.append((conv_id, self.path[-1]))

    def _add_segment(self, tokens: list[int], mask: list[bool]) -> None:
        ancestors = (
            _attention_intervals(self.segments[self.path[-1]]) if self.path else []
        )
        start = len(self.input_ids)
        position = sum(interval["end"] - interval["start"] for interval in ancestors)
        self.path.append(len(self.segments))
        self.segments.append(
            {
                "start": start,
                "end": start + len(tokens),
                "ancestors": ancestors,
                "n_conversations": 0,
            }
        )
        self.input_ids += tokens
        self.position_ids += range(position, position + len(tokens))
        self.loss_mask += mask


def _attention_intervals(segment: dict) -> list[dict]:
    """Return the token intervals of a segment and its ancestors, merging adjacent intervals."""
    ancestors = segment["ancestors"]
    start = segment["start"]
    if ancestors and ancestors[-1]["end"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "end": segment["end"]}]


def _build_packs(
    conversations: Iterator[dict], encode: partial, pack_tokens: int
) -> Iterator[_Pack]:
    """Pack one group's conversations, which must be sorted by their turns."""
    pack, prev_turns, encoded_turns = _Pack(), [], []
    for conv in conversations:
        n_shared = len(
            list(
                takewhile(
                    lambda pair: pair[0] == pair[1], zip(prev_turns, conv["turns"])
                )
            )
        )
        prev_turns, encoded_turns[n_shared:] = conv["turns"], [
            encode(**turn) for turn in conv["turns"][n_shared:]
        ]
        n_new_tokens = sum(len(tokens) for tokens, _ in encoded_turns[n_shared:])
        if (
            pack.segments
            and n_new_tokens
            and len(pack.input_ids) + n_new_tokens > pack_tokens
        ):
            yield pack
            pack, n_shared = _Pack(), 0
        pack.add(conv["conv_id"], encoded_turns, n_shared)
    yield pack


def _decode_packs(batches: Batches, tokenizer: Broadcast) -> Batches:
    decode = tokenizer.value.decode
    for batch in batches:
        formatted, loss_texts = [], []
        columns = batch.select(
            ["input_ids", "loss_mask", "segments", "conversations"]
        ).columns
        for input_ids, loss_mask, segments, conversations in zip(*columns):
            tokens, mask = input_ids.values.to_numpy(), loss_mask.values.to_numpy(
                zero_copy_only=False
            )
            for last_segment in conversations.values.field("last_segment").to_pylist():
                intervals = _attention_intervals(segments[last_segment].as_py())
                indices = np.concatenate(
                    [
                        np.arange(interval["start"], interval["end"])
                        for interval in intervals
                    ]
                )
                loss_spans = np.flatnonzero(
                    np.diff(mask[indices], prepend=False, append=False)
                ).reshape(-1, 2)
                formatted.append(decode(tokens[indices].tolist()))
                loss_texts.append(
                    [
                        decode(tokens[indices[start:end]].tolist())
                        for start, end in loss_spans
                    ]
                )
        yield pa.record_batch(
            {
                "conv_id": batch["conversations"].flatten().field("conv_id"),
                "formatted": pa.array(formatted, pa.string()),
                "loss_texts": pa.array(loss_texts, pa.list_(pa.string())),
            }
        )
