"""Landing zone with delivered files under ``files/`` and their metadata in a ``deliveries`` table.

The deliveries table stores each file's batch label and arrival time, which the file itself can't hold. Files placed
directly in ``files/`` are also read, with no label and their modification time as the arrival time. Only incomplete
uploads are skipped: files with a leading dot and files that Hadoop is still copying.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    sha2,
    substring_index,
    timestamp_add,
    timestamp_micros,
    try_validate_utf8,
    unix_micros,
    when,
)

from dossier.functions.measures import timestamp_literal
from dossier.schema import DUMP_FILES_SCHEMA
from dossier.sources.inputs import empty_dataframe
from dossier.sources.large_files import RECORDS_BEFORE, RecordFormat, is_large, pieces
from dossier.sources.store import VersionedStore

FILES, DELIVERIES = "files", "deliveries"
DELIVERY_SCHEMA = (
    "stored_as string, file_name string, label string, landed_at timestamp_ntz"
)
_METADATA_COLUMNS = ("file_name", "label", "landed_at")
RAW_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
)

# Names that are unsafe as paths, or that Spark would treat as hidden files, are hashed for storage.
_SAFE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9._-]{0,200}[a-z0-9]\z"


class LandingZone(VersionedStore):
    """Store for delivered files and their ``deliveries`` metadata table."""

    def deliver(self, files_df: DataFrame) -> None:
        """Write ``file_name`` and ``content`` rows as files from the executors. Null content creates an empty file.

        The deliveries table is published first, so a consumer never sees one of these files without its metadata.
        """
        file_name = col("file_name")
        stored_as = when(file_name.rlike(_SAFE_NAME_PATTERN), file_name).otherwise(
            concat(lit("x~"), sha2(file_name, 256))
        )
        deliveries_df = empty_dataframe(self.spark, DUMP_FILES_SCHEMA).unionByName(
            files_df, allowMissingColumns=True
        )
        deliveries_df = deliveries_df.withColumn("stored_as", stored_as)
        new_deliveries_df = deliveries_df.join(
            self._deliveries(), "stored_as", "left_anti"
        )
        self.append(DELIVERIES, new_deliveries_df.drop("content"))
        self.publish()
        self.folder.create(FILES)
        _write_files(
            deliveries_df.select("stored_as", col("content").cast("binary")),
            *self.folder.for_arrow(FILES),
        )

    def files(
        self, layout: RecordFormat, known_files_df: DataFrame | None = None
    ) -> DataFrame:
        """Return ``file_name``, ``label``, ``landed_at`` and ``content`` for files not in ``known_files_df``.

        Files older than the oldest new file are not opened, so reruns stay cheap as the directory grows.
        Large files are split into chunks according to ``layout``, each with a ``records_before`` offset.
        """
        raw_df = self.spark.read.format("binaryFile").load(self.folder.location(FILES))
        if known_files_df is not None:
            new_files_df = _filter_new_files(
                self._with_deliveries(raw_df), known_files_df
            )
            min_mtime = new_files_df.agg(
                F.min(unix_micros("modificationTime"))
            ).first()[0]
            raw_df = raw_df.where(
                col("modificationTime")
                >= timestamp_micros(lit(min_mtime).cast("bigint"))
            )
        return self.described(raw_df, known_files_df, layout)

    def arrivals(self, options: dict[str, int | str]) -> DataFrame:
        """Stream raw files, omitting the content of large ones. Pass each micro-batch to ``described`` with a layout."""
        self.folder.create(FILES)
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(RAW_FILE_SCHEMA)
            .options(**options)
        )
        raw_df = reader.load(self.folder.location(FILES))
        large_files_df = raw_df.where(is_large()).drop("content")
        return raw_df.where(~is_large()).unionByName(
            large_files_df, allowMissingColumns=True
        )

    def described(
        self, raw_df: DataFrame, known_files_df: DataFrame | None, layout: RecordFormat
    ) -> DataFrame:
        """Return new raw files, plus those Spark skips, in the format of ``files``. Non-UTF-8 content becomes null."""
        scanned_df = _filter_new_files(
            self._with_deliveries(raw_df), known_files_df
        ).where(~col("stored_as").startswith("_"))
        listing = self._overlooked_listing()
        skipped_df = self._listed(listing, known_files_df)
        columns = [
            *_METADATA_COLUMNS,
            try_validate_utf8(col("content").cast("string")).alias("content"),
        ]
        files_df = skipped_df.where(col("length") == 0).select(
            *_METADATA_COLUMNS, lit("").alias("content")
        )
        if any(file.size for file in listing) or raw_df.where(is_large()).count():
            unread_df = (
                scanned_df.where(is_large())
                .select(skipped_df.columns)
                .union(skipped_df.where(col("length") > 0))
            )
            chunks_df = pieces(unread_df, self.folder.for_arrow(FILES), layout).select(
                *columns, RECORDS_BEFORE
            )
            files_df = files_df.unionByName(chunks_df, allowMissingColumns=True)
            scanned_df = scanned_df.where(~is_large())
        return files_df.unionByName(
            scanned_df.select(*columns), allowMissingColumns=True
        )

    def has_overlooked(self, known_files_df: DataFrame | None) -> bool:
        """Return whether there are new files that the ``arrivals`` stream will never emit."""
        listing = self._overlooked_listing()
        return bool(listing) and not self._listed(listing, known_files_df).isEmpty()

    def _overlooked_listing(self) -> list[FileInfo]:
        """List the files that Spark's file sources skip: empty files and those with a leading underscore."""
        file_system, directory = self.folder.for_arrow(FILES)
        files = (
            file
            for file in file_system.get_file_info(FileSelector(directory))
            if file.is_file
        )
        completed_files = (
            file
            for file in files
            if not file.base_name.startswith(".") and file.extension != "_COPYING_"
        )
        return [
            file
            for file in completed_files
            if not file.size or file.base_name.startswith("_")
        ]

    def _listed(
        self, listing: list[FileInfo], known_files_df: DataFrame | None
    ) -> DataFrame:
        rows = [
            {"path": file.path, "modificationTime": file.mtime, "length": file.size}
            for file in listing
        ]
        files_df = self._with_deliveries(
            self.spark.createDataFrame(pa.Table.from_pylist(rows, _FILE_LISTING_SCHEMA))
        )
        return _filter_new_files(files_df, known_files_df).select(
            *_METADATA_COLUMNS, "stored_as", "length"
        )

    def _deliveries(self) -> DataFrame:
        return self.read(DELIVERIES, DELIVERY_SCHEMA)

    def _with_deliveries(self, raw_df: DataFrame) -> DataFrame:
        files_df = raw_df.withColumn("stored_as", substring_index("path", "/", -1))
        modified_at = timestamp_add(
            "MICROSECOND",
            unix_micros("modificationTime"),
            timestamp_literal(datetime(1970, 1, 1)),
        )
        return files_df.join(self._deliveries(), "stored_as", "left").withColumns(
            {
                "file_name": coalesce("file_name", "stored_as"),
                "landed_at": when(isnull("file_name"), modified_at).otherwise(
                    col("landed_at")
                ),
            }
        )


def _filter_new_files(
    files_df: DataFrame, known_files_df: DataFrame | None
) -> DataFrame:
    return (
        files_df
        if known_files_df is None
        else files_df.join(known_files_df, "file_name", "left_anti")
    )


def _write_files(files_df: DataFrame, file_system: FileSystem, output_dir: str) -> None:
    """Write each file atomically via a rename, skipping existing files so task retries are idempotent."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = f"{output_dir}/.draft-{uuid.uuid4().hex}"
        for batch in batches:
            for file_name, content in zip(batch[0].to_pylist(), batch[1]):
                if not file_system.get_file_info(f"{output_dir}/{file_name}").is_file:
                    with file_system.open_output_stream(
                        temp_path, compression=None
                    ) as stream:
                        stream.write(content.as_buffer() or b"")
                    file_system.move(temp_path, f"{output_dir}/{file_name}")
            yield batch.select(["stored_as"])

    files_df.mapInArrow(write_partition, "stored_as string").write.format("noop").mode(
        "append"
    ).save()
