"""Write a corpus as binary token sequences, pre-shuffled into training order.

Documents are tokenized, terminated with an end token, concatenated and split into fixed-length sequences. A keyed
permutation assigns each sequence a *slot* (its position in training order), and each shard stores a range of slots at
a fixed stride. A trainer can therefore read the shards sequentially and resume at any slot with a single seek. The
output depends on the key and the row order, but not on Spark's partitioning. Each token is shuffled once.

    location/shards/shard=N/part-*   records of little-endian token ids, each record terminated by a zero id
    location/documents/              Parquet index of each document's token range in the unpermuted stream
    location/layout.json             written last, as a completion marker

Shards are written by Spark's built-in text writer, with the zero id as the line separator. It only commits files from
successful tasks and supports every file system available to the session.
"""

import json
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    floor,
    least,
    lit,
    octet_length,
    repeat,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)

from dossier.llm.arrays import (
    Ragged,
    to_ragged_bytes,
    sizes_to_offsets,
    ranges,
    slice_batches,
)
from dossier.llm.bpe import Codec
from dossier.llm.frames import eager_shuffle_cleanup, sanitize_text, written
from dossier.llm.permutation import Permutation
from dossier.operators.skew import removing_steps, get_shuffle_partitions
from dossier.sources.folders import Folder
from dossier.sources.inputs import empty_dataframe

END_TOKEN = "<|endoftext|>"

# Shards are written in several passes, so executors only need enough disk space for one pass at a time.
WRITE_PASSES = 3

_SEQUENCE_SCHEMA = "slot bigint, sequence_id bigint, shard bigint, byte_offset bigint, n_tokens bigint, tokens binary"


class ShardLayout(NamedTuple):
    """Metadata needed to locate a sequence in the shards."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    key: str

    @property
    def n_sequences(self) -> int:
        """The number of sequences. The last sequence in the stream is padded with end tokens."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be shorter than the others."""
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def id_bytes(self) -> int:
        """The size of a token id in bytes."""
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        """The size of a record in bytes, including its terminator."""
        return (self.sequence_length + 1) * self.id_bytes

    @property
    def order(self) -> Permutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return Permutation(self.n_sequences, self.key)


def write_token_shards(
    docs: DataFrame,
    codec: Codec,
    location: str,
    key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    end_token: str = END_TOKEN,
) -> ShardLayout:
    """Write all rows as token shards to a new ``location``, permuted by ``key``. Existing output is never overwritten.

    Documents are concatenated in DataFrame order; sort the input to make the output independent of its file layout.
    A null or empty text produces only the end token, and a long text spans multiple sequences. Duplicate rows and rows
    with null ids are all written. Other columns are ignored. Empty input produces a layout with no shards.
    """
    folder = Folder(docs.sparkSession, location)
    dtype = "<u2" if codec.vocabulary.size <= 1 << 16 else "<u4"
    eos_id = np.array(codec.vocabulary.special_ids[end_token.encode()], dtype)
    with removing_steps(), eager_shuffle_cleanup(docs.sparkSession):
        stream, total_tokens = _build_token_stream(docs, codec, eos_id)
        stream.select("doc_id", "first_token", "n_tokens").write.parquet(
            folder.location("documents")
        )
        layout = ShardLayout(
            total_tokens, sequence_length, sequences_per_shard, dtype, key
        )
        for shard_ids in filter(
            len, np.array_split(np.arange(layout.n_shards), WRITE_PASSES)
        ):
            records = _assemble_sequences(
                stream, layout, range(shard_ids[0], shard_ids[-1] + 1), eos_id.tobytes()
            )
            writer = (
                records.write.mode("append")
                .partitionBy("shard")
                .options(maxRecordsPerFile=0)
            )
            writer.text(
                folder.location("shards"),
                compression="none",
                lineSep="\0" * layout.id_bytes,
            )
    folder.write_once("layout.json", json.dumps(layout._asdict()))
    return layout


def read_sequences(spark: SparkSession, location: str, from_slot: int = 0) -> DataFrame:
    """Read sequences starting at ``from_slot``, with their storage position, stream ``sequence_id`` and ``tokens``.

    ``n_tokens`` excludes the padding in the stream's last sequence. Earlier shards are not opened.
    """
    folder = Folder(spark, location)
    layout = ShardLayout(**json.loads(folder.read_text("layout.json")))
    if from_slot >= layout.n_sequences:
        return empty_dataframe(spark, _SEQUENCE_SCHEMA)
    files = spark.read.format("binaryFile").load(folder.location("shards"))
    files = files.where(col("shard") >= from_slot // layout.sequences_per_shard)
    offsets = sequence(lit(0), col("length") - 1, lit(layout.stride))
    records = files.withColumn("byte_offset", explode(offsets))
    shard = col("shard").cast("bigint")
    offset = col("byte_offset")
    seq_len = layout.sequence_length
    sequences = records.select(
        (shard * layout.sequences_per_shard + floor(offset / layout.stride)).alias(
            "slot"
        ),
        shard,
        offset,
        substring("content", (offset + 1).cast("int"), seq_len * layout.id_bytes).alias(
            "tokens"
        ),
    ).where(col("slot") >= from_slot)

    def to_sequence_ids(slots: pa.Array) -> pa.Array:
        return pa.array(layout.order.invert(slots.to_numpy()))

    with_ids = sequences.withColumn(
        "sequence_id", arrow_udf(to_sequence_ids, "bigint")("slot")
    )
    n_tokens = least(layout.n_tokens - col("sequence_id") * seq_len, lit(seq_len))
    return with_ids.select(
        "slot",
        "sequence_id",
        "shard",
        "byte_offset",
        n_tokens.alias("n_tokens"),
        "tokens",
    )


def stream_sequences(uri: str, from_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield the token ids of each sequence in training order, without using Spark.

    To resume, set ``from_slot`` to the number of sequences already read.
    """
    filesystem, root = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{root}/layout.json") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    first_shard, records_to_skip = divmod(from_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        entries = filesystem.get_file_info(
            fs.FileSelector(f"{root}/shards/shard={shard}")
        )
        (path,) = (
            entry.path for entry in entries if entry.base_name.startswith("part-")
        )
        with filesystem.open_input_file(path) as stream:
            stream.seek(records_to_skip * layout.stride if shard == first_shard else 0)
            while record := stream.read(layout.stride):
                yield np.frombuffer(record, layout.dtype, layout.sequence_length)


def _build_token_stream(
    docs: DataFrame, codec: Codec, eos_id: np.ndarray
) -> tuple[DataFrame, int]:
    """Return each document's packed ``ids`` and ``first_token`` offset in the stream, plus the total token count.

    Offsets are computed within each partition, so only one total per partition is collected to the driver.
    """
    encode = codec.encoder()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids in encode(batch["text"]):
                ids_with_eos = np.insert(
                    ids.values.astype(eos_id.dtype), ids.offsets[1:], eos_id
                )
                tokens = Ragged(ids_with_eos, sizes_to_offsets(ids.sizes + 1))
                columns = (
                    doc_ids[: ids.height],
                    tokens.to_binary(),
                    token_offset + tokens.offsets[:-1],
                    tokens.sizes,
                )
                yield pa.record_batch(
                    list(columns), ["doc_id", "ids", "before", "n_tokens"]
                )
                doc_ids = doc_ids[ids.height :]
                token_offset = token_offset + len(tokens.values)

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    tokenized = texts.mapInArrow(
        tokenize, "doc_id bigint, ids binary, before bigint, n_tokens bigint"
    )
    tokenized = written(tokenized.withColumn("task", spark_partition_id())).frame
    totals = (
        tokenized.groupBy("task")
        .agg(F.sum("n_tokens").alias("total"))
        .toArrow()
        .sort_by("task")
    )
    partition_offsets = sizes_to_offsets(totals["total"].to_numpy())
    offsets_df = docs.sparkSession.createDataFrame(
        pa.table({"task": totals["task"], "opening": partition_offsets[:-1]})
    )
    stream = tokenized.join(broadcast(offsets_df), "task").withColumn(
        "first_token", col("opening") + col("before")
    )
    return stream, int(partition_offsets[-1])


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries and yield the fragments in ``shards``, tagged with their slots."""
    seq_len = layout.sequence_length
    for batch in slice_batches(batches, "ids"):
        packed = to_ragged_bytes(batch["ids"])
        doc_starts = batch["first_token"].to_numpy()
        doc_ends = doc_starts + packed.sizes // layout.id_bytes
        fragment_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        sequence_ids = ranges(doc_starts // seq_len, fragment_counts)
        starts = np.maximum(
            sequence_ids * seq_len, np.repeat(doc_starts, fragment_counts)
        )
        sizes = (
            np.minimum(
                (sequence_ids + 1) * seq_len, np.repeat(doc_ends, fragment_counts)
            )
            - starts
        )
        ids = Ragged(
            packed.values, sizes_to_offsets(sizes * layout.id_bytes)
        ).to_binary()
        slots = layout.order.apply(sequence_ids)
        shard_ids = slots // layout.sequences_per_shard
        fragments = pa.record_batch(
            {"shard": shard_ids, "slot": slots, "start": starts, "ids": ids}
        )
        yield fragments.filter((shard_ids >= shards.start) & (shard_ids < shards.stop))


def _assemble_sequences(
    stream: DataFrame, layout: ShardLayout, shards: range, eos_bytes: bytes
) -> DataFrame:
    """Assemble the sequences of ``shards`` in slot order. Slots are uniform, so range partitioning needs no sampling."""
    split_fragments = partial(_split_into_fragments, layout=layout, shards=shards)
    schema = "shard bigint, slot bigint, start bigint, ids binary"
    fragments = stream.select("first_token", "ids").mapInArrow(split_fragments, schema)
    n_partitions = min(len(shards), get_shuffle_partitions(stream))
    partition_id = floor(
        (col("shard") - shards.start) * n_partitions / len(shards)
    ).cast("int")
    partitioned = fragments.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    # Spark concatenates and writes strings as raw bytes, even if they are not valid UTF-8.
    sorted_fragments = sort_array(
        collect_list(struct("start", col("ids").cast("string").alias("ids")))
    )
    sequences = partitioned.groupBy("task", "shard", "slot").agg(
        array_join(sorted_fragments["ids"], "").alias("ids")
    )
    pad_length = layout.sequence_length - octet_length("ids") / len(eos_bytes)
    padding = repeat(lit(eos_bytes).cast("string"), pad_length.cast("int"))
    return sequences.sortWithinPartitions("shard", "slot").select(
        "shard", concat("ids", padding).alias("record")
    )
