"""Landing zones for source files, backed by a folder or by a table with one row per file."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import product
from operator import or_
from typing import ClassVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    regexp_replace,
    substr,
    unix_micros,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from clinlake.functions.dates import utc_from_micros
from clinlake.functions.formats import parse_csv_header
from clinlake.operators.skew import fits_broadcast, lookup_join
from clinlake.session import ensure_min_parallelism
from clinlake.sinks import files
from clinlake.sinks.scratch import materialize
from clinlake.sources.lines import (
    HeaderReader,
    read_block_lines,
    explode_large_file_lines,
    build_unreadable_file_lines,
    explode_file_lines,
)

# Files above this size are split across tasks; smaller files are parsed in a single task.
LARGE_FILE_BYTES = 8 * 2**20
# Selections of up to this many files are applied as an IN filter; larger ones use a join.
MAX_NAMED_FILES = 10_000
# By default, a file stream ignores files more than a week older than the newest one.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}
HIDDEN_NAME = "HIDDEN_NAME"

_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"


class LandingZone(ABC):
    """A set of files, each with an ``object_key`` holding its path relative to the zone root."""

    # Columns that uniquely identify a file.
    identity: ClassVar[list[str]] = ["object_key"]

    @property
    def file_columns(self) -> list[str]:
        """The file metadata columns included in every row read from a file."""
        return [*self.identity, "last_modified"]

    @abstractmethod
    def objects(self) -> DataFrame:
        """Return the file columns plus ``size_bytes, content_type, storage_error``, without parsing any file."""

    @abstractmethod
    def folder_bytes(self, folder: str) -> int:
        """Return an upper bound on the total size of a folder's files, in bytes."""

    @abstractmethod
    def lines(
        self,
        folders: Sequence[str],
        extensions: Sequence[str],
        read_header: HeaderReader = parse_csv_header,
    ) -> DataFrame:
        """Read text files as lines (see :mod:`clinlake.sources.lines`). Only CSV files have a header."""

    @abstractmethod
    def contents(self, folders: Sequence[str], extensions: Sequence[str]) -> DataFrame:
        """Return the file columns and each file's binary ``content``, which is null for unreadable files."""

    @abstractmethod
    def only(self, chosen: DataFrame) -> LandingZone:
        """Return a copy of this zone restricted to the files listed in ``chosen``."""

    def parquet(
        self, folder: str, schema: StructType
    ) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the rows of Parquet files Spark can read with ``schema``, and the :meth:`contents` of the rest."""
        return None, self.contents([folder], ["parquet"])


@dataclass(frozen=True)
class FileArrivalStream:
    """A ``stream`` with one row per new file, and a function mapping a micro-batch to a zone of its files."""

    stream: DataFrame
    zone_of: Callable[[DataFrame], LandingZone]


def in_folder(folder: str) -> Column:
    return col("object_key").startswith(folder + "/")


def has_extension(*extensions: str) -> Column:
    return col("object_key").rlike(_extension_pattern(extensions))


def matches_folder_and_extension(
    folders: Sequence[str], extensions: Sequence[str]
) -> Column:
    return reduce(or_, map(in_folder, folders)) & has_extension(*extensions)


@dataclass(frozen=True)
class ObjectTable(LandingZone):
    """A table with one row per file, holding its metadata and ``file_text`` (unless binary or unreadable)."""

    table: DataFrame
    large_file_bytes: int = LARGE_FILE_BYTES
    chosen: DataFrame | None = None

    def objects(self) -> DataFrame:
        return _filter_selected_files(self._texts().drop("file_text"), self.chosen)

    def folder_bytes(self, folder: str) -> int:
        return (
            self._texts().filter(in_folder(folder)).agg(F.sum("size_bytes")).first()[0]
            or 0
        )

    def lines(
        self,
        folders: Sequence[str],
        extensions: Sequence[str],
        read_header: HeaderReader = parse_csv_header,
    ) -> DataFrame:
        files_df = self._texts().filter(
            matches_folder_and_extension(folders, extensions)
        )
        columns = [*self.file_columns, "file_text"]
        is_large = col("size_bytes") > self.large_file_bytes
        small_files_df = _filter_selected_files(
            ensure_min_parallelism(
                files_df.filter(~is_large).select(*columns), "object_key"
            ),
            self.chosen,
        )
        large_files_df = _filter_selected_files(
            files_df.filter(is_large).select(*columns), self.chosen
        )
        return explode_file_lines(small_files_df, read_header).unionByName(
            explode_large_file_lines(large_files_df, read_header)
        )

    def contents(self, folders: Sequence[str], extensions: Sequence[str]) -> DataFrame:
        content = col("file_text").cast("binary").alias("content")
        files_df = (
            self._texts()
            .filter(matches_folder_and_extension(folders, extensions))
            .select(*self.file_columns, content)
        )
        return _filter_selected_files(
            ensure_min_parallelism(files_df, "object_key"), self.chosen
        )

    def only(self, chosen: DataFrame) -> ObjectTable:
        chosen = _filter_selected_files(
            chosen.select(*self.identity).distinct(), self.chosen
        )
        return replace(
            self, chosen=broadcast(chosen) if fits_broadcast(chosen) else chosen
        )

    def _texts(self) -> DataFrame:
        return self.table


class BlobTable(ObjectTable):
    """A table of ``object_id, object_key, last_modified, content``, with null content for unreadable files."""

    identity = ["object_id", "object_key"]

    def lines(
        self,
        folders: Sequence[str],
        extensions: Sequence[str],
        read_header: HeaderReader = parse_csv_header,
    ) -> DataFrame:
        unreadable_df = _filter_selected_files(
            self.table.filter(
                matches_folder_and_extension(folders, extensions) & isnull("content")
            ),
            self.chosen,
        )
        placeholders_df = build_unreadable_file_lines(
            unreadable_df.select(*self.file_columns), read_header
        )
        return (
            super().lines(folders, extensions, read_header).unionByName(placeholders_df)
        )

    def _texts(self) -> DataFrame:
        return self.table.select(
            *self.file_columns,
            coalesce(length("content"), lit(0)).cast("long").alias("size_bytes"),
            lit(None).cast("string").alias("content_type"),
            when(isnull("content"), "UNREADABLE").alias("storage_error"),
            col("content").cast("string").alias("file_text"),
        )


@dataclass(frozen=True)
class Folder(LandingZone):
    """A landing zone backed by a folder on any file system.

    Spark skips files and folders whose names start with ``_`` or ``.``. These files are listed with the storage
    error ``HIDDEN_NAME`` and treated as unreadable, so they are quarantined. If the zone is too large to list on
    every notification check, pass the storage inventory as ``listing``, with the same schema as :meth:`objects`.
    """

    spark: SparkSession
    path: str
    large_file_bytes: int = LARGE_FILE_BYTES
    chosen: DataFrame | None = None
    listing: DataFrame | None = None

    def objects(self) -> DataFrame:
        if self.listing is not None:
            return _filter_selected_files(self.listing, self.chosen)
        scan_df = self.spark.read.load(
            self.path, format="binaryFile", recursiveFileLookup=True
        )
        # The scan skips empty files, but Spark's file index still lists them.
        keys_df = files.input_files(scan_df).select(self._key(col("value")))
        visible_df = keys_df.join(
            scan_df.select(*self._metadata(), col("length").alias("size_bytes")),
            "object_key",
            "left",
        )
        hidden_df = self._hidden([""]).withColumn("storage_error", lit(HIDDEN_NAME))
        listing_df = visible_df.fillna({"size_bytes": 0}).unionByName(
            hidden_df, allowMissingColumns=True
        )
        return _filter_selected_files(
            listing_df.withColumn("content_type", lit(None).cast("string")), self.chosen
        )

    def folder_bytes(self, folder: str) -> int:
        return files.folder_bytes(self.spark, f"{self.path}/{folder}")

    def lines(
        self,
        folders: Sequence[str],
        extensions: Sequence[str],
        read_header: HeaderReader = parse_csv_header,
    ) -> DataFrame:
        is_large = col("_metadata.file_size") > self.large_file_bytes
        small_files_df = self._scan(
            folders, extensions, "text", "file_text string", wholetext=True
        ).filter(~is_large)
        line_dfs = [
            explode_file_lines(
                small_files_df.select(*self._metadata(), "file_text"), read_header
            )
        ]
        for extension in extensions:
            large_files_df = self._scan(
                folders, [extension], "text", "value string", lineSep="\n"
            ).filter(is_large)
            if not large_files_df.isEmpty():
                line_dfs.append(
                    read_block_lines(
                        large_files_df,
                        self._describe,
                        read_header if extension == "csv" else None,
                    )
                )
        hidden_df = self._hidden(folders, extensions).select(*self.file_columns)
        lines_df = self._kept(
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                line_dfs,
            )
        )
        return lines_df.unionByName(
            build_unreadable_file_lines(
                _filter_selected_files(hidden_df, self.chosen), read_header
            )
        )

    def contents(self, folders: Sequence[str], extensions: Sequence[str]) -> DataFrame:
        visible_df = self._scan(folders, extensions, "binaryFile", _BINARY_FILE).select(
            *self._metadata(), "content"
        )
        hidden_df = self._hidden(folders, extensions).select(*self.file_columns)
        return self._kept(visible_df).unionByName(
            _filter_selected_files(hidden_df, self.chosen), allowMissingColumns=True
        )

    def parquet(
        self, folder: str, schema: StructType
    ) -> tuple[DataFrame | None, DataFrame | None]:
        def read_rows(zone: Folder, **options) -> DataFrame:
            scan_df = zone._scan([folder], ["parquet"], "parquet", schema, **options)
            return zone._kept(scan_df.select(*self._metadata(), *schema.names))

        if self._footers_fit(folder, schema):
            hidden_df = _filter_selected_files(
                self._hidden([folder], ["parquet"]), self.chosen
            ).select(*self.file_columns)
            return read_rows(self), (
                None
                if hidden_df.isEmpty()
                else hidden_df.withColumn("content", lit(None).cast("binary"))
            )

        # Spark can read a file if scanning all columns returns the row count recorded in its footer.
        by_file = read_rows(self, ignoreCorruptFiles=True).groupBy("object_key")
        scanned_counts_df = materialize(
            by_file.agg(count("*").alias("count"), F.max(F.hash(*schema.names))),
            "read-rows",
        )
        readable_df = materialize(
            scanned_counts_df.join(by_file.count(), ["object_key", "count"]).select(
                "object_key"
            ),
            "sound-files",
        )
        listing_df = self.contents([folder], ["parquet"]).select("object_key")
        fallback_df = materialize(
            listing_df.join(readable_df, "object_key", "left_anti"), "other-files"
        )
        return read_rows(self.only(readable_df)), self.only(fallback_df).contents(
            [folder], ["parquet"]
        )

    def only(self, chosen: DataFrame) -> Folder:
        return replace(
            self,
            chosen=_filter_selected_files(
                chosen.select("object_key").distinct(), self.chosen
            ),
        )

    def arrivals(self, folder: str, **options: str) -> FileArrivalStream:
        """Stream the metadata of files arriving in a subfolder. ``options`` are passed to the file source."""
        reader = self.spark.readStream.options(
            **NO_AGE_LIMIT, recursiveFileLookup=True
        ).options(**options)
        metadata_df = reader.load(
            f"{self.path}/{folder}", "binaryFile", _BINARY_FILE
        ).select(*self._metadata())
        return FileArrivalStream(metadata_df, self.only)

    def _scan(
        self,
        folders: Sequence[str],
        extensions: Sequence[str],
        file_format: str,
        schema: StructType | str,
        **options,
    ) -> DataFrame:
        """Read rows from files with the given extensions, without opening other files."""
        file_filter = col("_metadata.file_name").rlike(_extension_pattern(extensions))
        if self._chosen_names is not None:
            file_filter &= self._key(col("_metadata.file_path")).isin(
                self._chosen_names
            )
        paths = [
            path
            for folder in folders
            if files.exists(self.spark, path := f"{self.path}/{folder}")
        ]
        return self.spark.read.load(
            paths, file_format, schema, recursiveFileLookup=True, **options
        ).filter(file_filter)

    def _footers_fit(self, folder: str, schema: StructType) -> bool:
        """Return whether every Parquet file in the folder has a footer whose types match ``schema``."""
        glob_pattern = "*." + files.case_insensitive_glob("parquet")
        reader = self.spark.read.options(
            mergeSchema=True, recursiveFileLookup=True, pathGlobFilter=glob_pattern
        )
        try:
            actual_types = {
                field.name.lower(): field.dataType
                for field in reader.parquet(f"{self.path}/{folder}").schema
            }
        except (AnalysisException, Py4JJavaError):
            return False
        return all(
            actual_types.get(field.name.lower(), field.dataType) == field.dataType
            for field in schema
        )

    def _hidden(
        self, folders: Sequence[str], extensions: Sequence[str] = ("",)
    ) -> DataFrame:
        """Return the file columns and ``size_bytes`` of hidden files in ``folders`` (any extension by default)."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if self._chosen_names is not None and not any(
            re.search("(^|/)[_.]", name) for name in self._chosen_names
        ):
            paths = []
        hidden_files = [
            file._asdict()
            for path, extension in product(paths, extensions)
            for file in files.list_hidden_files(self.spark, path, extension)
        ]
        status_schema = pa.schema(
            {
                "path": pa.string(),
                "size_bytes": pa.int64(),
                "modified_millis": pa.int64(),
            }
        )
        listing_df = self.spark.createDataFrame(
            pa.Table.from_pylist(hidden_files, status_schema)
        )
        return listing_df.select(
            substr("path", lit(len(self._root) + 1)).alias("object_key"),
            utc_from_micros(col("modified_millis") * 1000).alias("last_modified"),
            "size_bytes",
        )

    @cached_property
    def _root(self) -> str:
        return files.absolute_path(self.spark, self.path).rstrip("/") + "/"

    @cached_property
    def _chosen_names(self) -> list[str] | None:
        if self.chosen is None:
            return None
        names = [name for (name,) in self.chosen.take(MAX_NAMED_FILES + 1)]
        return names if len(names) <= MAX_NAMED_FILES else None

    def _kept(self, df: DataFrame) -> DataFrame:
        """Filter to the selected files, unless the filter was already pushed down to the scan."""
        if self.chosen is None or self._chosen_names is not None:
            return df
        return lookup_join(df, self.chosen, ["object_key"], "left_semi")

    def _metadata(self) -> list[Column]:
        return self._describe(
            col("_metadata.file_path"), col("_metadata.file_modification_time")
        )

    def _describe(self, uri: Column, modified_at: Column) -> list[Column]:
        return [
            self._key(uri),
            utc_from_micros(unix_micros(modified_at)).alias("last_modified"),
        ]

    def _key(self, uri: Column) -> Column:
        path = url_decode(
            F.replace(
                regexp_replace(uri, r"\A[^/]*+(?://[^/]*+)?", ""), lit("+"), lit("%2B")
            )
        )
        return substr(path, lit(len(self._root) + 1)).alias("object_key")


def _filter_selected_files(df: DataFrame, chosen: DataFrame | None) -> DataFrame:
    return df if chosen is None else df.join(chosen, chosen.columns, "left_semi")


def _extension_pattern(extensions: Sequence[str]) -> str:
    return rf"(?i)\.(?:{'|'.join(map(re.escape, extensions))})\z"
