"""A Parquet or CSV table with atomic commits, whose directory contains only current files.

Spark's ``overwrite`` deletes the old files before the new ones exist, and its ``append`` exposes
files one by one, so a job that fails midway would lose or partially load data. Here every change is
written to a staging directory and committed by rename, and the files it replaces are archived::

    sales_lines/version=00000001/part-*.parquet
    sales_lines/version=00000002/part-*.parquet
    sales_lines.aside/replaced-by-00000002/...      left for the owner's cleanup job

Other tools can therefore read a table as a plain directory. A table supports one writer at a time
and, like a streaming checkpoint, requires a file system with atomic renames.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, substring_index
from pyspark.sql.types import StructType

from tillbook.operators.copies import exclude_existing_keys
from tillbook.operators.lookup import LookupTable
from tillbook.storage.folder import Folder
from tillbook.storage.formats import PARQUET, UNORDERED_LAYOUT, FileFormat, FileLayout

_MANIFEST_FILE = "_manifest.json"
# Lists the files replaced by an upsert. Present from the commit until they have all been archived.
_REPLACED_LIST_FILE = "_replaced.json"
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    progress: int | None = None
    last_rewrite: int = 0

    @property
    def folder(self) -> str:
        return _version_dir_name(self.version)

    def has_reached(self, progress: int | None) -> bool:
        return None not in (progress, self.progress) and progress <= self.progress


class StoredTable:
    """A versioned table that supports append, replace and upsert.

    Every write takes an optional ``progress`` number, such as a streaming batch id. It is stored
    with the commit, and a write whose number has already been reached is skipped. This makes
    replays after a failure safe even if the write itself isn't idempotent. An append or upsert that
    changes no rows commits nothing.

    If no ``schema`` is declared, the table takes the schema of the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
        layout: FileLayout = UNORDERED_LAYOUT,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._declared_schema = schema
        self._format = file_format
        self._layout = layout
        self._folder = Folder(spark, self.path)
        self._aside = Folder(spark, f"{self.path}.aside")

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits so far."""
        return self._manifest().version

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._latest_folder() is not None

    @property
    def progress(self) -> int | None:
        """The highest committed ``progress`` number."""
        return self._manifest().progress

    def read(self) -> DataFrame:
        """Read the current snapshot. It ignores later appends and fails if its files are archived."""
        manifest = self._manifest()
        df = self._scan(
            manifest, [self._folder / "version=*"] if manifest.version else []
        )
        replaced_files = self._still_to_move(manifest)
        return (
            df.filter(~_relative_file_path().isin(replaced_files))
            if replaced_files
            else df
        )

    def together_with(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the same columns of this table, if it exists."""
        return df.union(self.read().select(*df.columns)) if self.exists else df

    def appended_since(self, version: int | None) -> DataFrame | None:
        """Return rows appended after ``version``, or None if it is None or rows were since replaced."""
        paths = self.folders_since(version)
        return None if paths is None else self._scan(self._manifest(), paths)

    def folders_since(self, version: int | None) -> list[str] | None:
        """Return the version directories that ``appended_since`` reads."""
        manifest = self._manifest()
        if version is None or not manifest.last_rewrite <= version <= manifest.version:
            return None
        newer_versions = range(version + 1, manifest.version + 1)
        return [self._folder / _version_dir_name(v) for v in newer_versions]

    def lacking(
        self, df: DataFrame, *key_cols: str, table_key_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table yet (an anti join).

        Pass ``table_key_cols`` if the key columns have different names in the table.
        """
        if not self.exists:
            return df
        return exclude_existing_keys(
            df, self.read().select(*(table_key_cols or key_cols)).toDF(*key_cols)
        )

    def append(
        self, df: DataFrame, progress: int | None = None, in_ranges: bool = False
    ) -> None:
        """Append ``df`` without rewriting existing files, creating the table if needed.

        Set ``in_ranges`` to skip the shuffle if ``df`` is already range-partitioned for the layout.
        """
        manifest = self._settled_manifest()
        if not manifest.has_reached(progress):
            self._add_version(manifest, df, progress, in_ranges=in_ranges)

    def replace(self, df: DataFrame, progress: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from this table."""
        manifest = self._settled_manifest()
        if manifest.has_reached(progress):
            return
        if not manifest.version:
            return self._add_version(manifest, df, progress)
        schema = self._declared_schema or df.schema
        with self._staged(manifest, df, schema, progress, rewrites=True) as (
            staging,
            new_manifest,
        ):
            self._folder.move(
                "", self._aside / _replaced_by_dir_name(new_manifest.version)
            )
            try:
                self._aside.move(staging, self.path)
            finally:
                self._undo_broken_swap()

    def upsert(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        delete_condition: Column | None = None,
        progress: int | None = None,
    ) -> None:
        """Delete the rows that match ``keys_df`` or ``delete_condition``, then insert ``df``.

        Only files containing a deleted row are rewritten (copy-on-write). If the table is clustered
        by the key, few files are affected, and the scan that finds them uses file statistics to
        skip the rest.
        """
        manifest, matched_files = self._settled_manifest(), []
        if manifest.has_reached(progress):
            return
        if manifest.version:
            key_lookup = LookupTable(keys_df, *keys_df.columns)
            condition = lit(False) if delete_condition is None else delete_condition
            matched_files = _find_matching_files(self.read(), key_lookup, condition)
            if matched_files:
                existing_df = self._scan(
                    manifest, [self._folder / name for name in matched_files]
                )
                retained_df = key_lookup.exclude(
                    existing_df.filter(~condition.eqNullSafe(True))
                )
                df = retained_df.unionByName(df)
        self._add_version(manifest, df, progress, matched_files)

    def obsolete_paths(self) -> list[str]:
        """List archived files and leftovers of failed runs, safe to delete while no job is writing."""
        self._latest_folder()
        return [self._aside / name for name in self._aside.names("*")]

    def _latest_folder(self) -> str | None:
        latest_dir = self._folder.last_name("version=*")
        return latest_dir or (
            self._folder.last_name("version=*") if self._undo_broken_swap() else None
        )

    def _undo_broken_swap(self) -> bool:
        """Roll back a ``replace`` that was interrupted between its two renames, if there is one."""
        backup_dir = (
            None if "" in self._folder else self._aside.last_name("replaced-by-*")
        )
        if backup_dir is None or not self._aside.names(
            f"_staging-*/version={backup_dir[-8:]}"
        ):
            return False
        self._aside.move(backup_dir, self.path)
        return True

    def _manifest(self) -> _Manifest:
        latest_dir = self._latest_folder()
        fields = (
            json.loads(self._folder.read_text(f"{latest_dir}/{_MANIFEST_FILE}"))
            if latest_dir
            else {}
        )
        return _Manifest(**fields)

    def _still_to_move(self, manifest: _Manifest) -> list[str]:
        list_file = f"{manifest.folder}/{_REPLACED_LIST_FILE}"
        is_pending = (
            0 < manifest.last_rewrite == manifest.version and list_file in self._folder
        )
        return json.loads(self._folder.read_text(list_file)) if is_pending else []

    def _settled_manifest(self) -> _Manifest:
        """Finish archiving the files replaced by the last upsert, then return the manifest."""
        manifest = self._manifest()
        if replaced_files := self._still_to_move(manifest):
            archive_dir = self._aside / _replaced_by_dir_name(manifest.version)
            for name in (*replaced_files, f"{manifest.folder}/{_REPLACED_LIST_FILE}"):
                if name in self._folder:
                    self._folder.move(name, f"{archive_dir}/{name}")
        return manifest

    def _schema(self, manifest: _Manifest) -> StructType | None:
        return self._declared_schema or (
            manifest.schema and StructType.fromJson(manifest.schema)
        )

    def _scan(self, manifest: _Manifest, paths: list[str]) -> DataFrame:
        schema = self._schema(manifest)
        if schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        reader = self.spark.read.options(
            **self._format.read_options, recursiveFileLookup=True
        )
        return reader.load(paths, self._format.name, schema)

    def _add_version(
        self,
        manifest: _Manifest,
        df: DataFrame,
        progress: int | None,
        replaced_files: Sequence[str] = (),
        in_ranges: bool = False,
    ) -> None:
        schema = self._schema(manifest) or df.schema
        rewrites = bool(replaced_files)
        with self._staged(manifest, df, schema, progress, rewrites, in_ranges) as (
            staging,
            new_manifest,
        ):
            if replaced_files:
                self._aside.write_text(
                    f"{staging}/{new_manifest.folder}/{_REPLACED_LIST_FILE}",
                    json.dumps(replaced_files),
                )
            if new_manifest != manifest:
                self._aside.move(
                    f"{staging}/{new_manifest.folder}",
                    self._folder / new_manifest.folder,
                )
        if replaced_files:
            self._settled_manifest()

    @contextmanager
    def _staged(
        self,
        manifest: _Manifest,
        df: DataFrame,
        schema: StructType,
        progress: int | None,
        rewrites: bool,
        in_ranges: bool = False,
    ) -> Iterator[tuple[str, _Manifest]]:
        """Stage the next version, and yield the staging directory name and the new manifest.

        If there is nothing to commit, the current manifest is yielded instead.
        """
        new_manifest = _Manifest(
            version=manifest.version + 1,
            schema=schema.toNullable().jsonValue(),
            progress=manifest.progress if progress is None else progress,
            last_rewrite=manifest.version + 1 if rewrites else manifest.last_rewrite,
        )
        df = self._format.spell(df.select(*schema.names).to(schema))
        options = {
            "format": self._format.name,
            **self._format.write_options,
            **_NO_SUCCESS_FILE_OPTIONS,
        }
        with self._aside.staging() as staging:
            # Spark only creates non-empty partitions, so this detects empty output without a count.
            writer = self._layout.writer(df, in_ranges, _rows=lit("any"))
            writer.save(self._aside / staging, **options)
            output_dir = f"{staging}/_rows=any"
            version_dir = f"{staging}/{new_manifest.folder}"
            if output_dir in self._aside:
                self._aside.move(output_dir, self._aside / version_dir)
            elif rewrites or not manifest.version:
                self._layout.write_empty(df, self._aside / version_dir, options)
            else:
                new_manifest = manifest
            if new_manifest != manifest:
                self._aside.write_text(
                    f"{version_dir}/{_MANIFEST_FILE}", json.dumps(asdict(new_manifest))
                )
            yield staging, new_manifest


def _version_dir_name(version: int) -> str:
    return f"version={version:08d}"


def _replaced_by_dir_name(version: int) -> str:
    return f"replaced-by-{version:08d}"


def _relative_file_path(path_col: str = "_metadata.file_path") -> Column:
    """Return the file path relative to the table root, starting with its version directory."""
    return concat(lit("version="), substring_index(path_col, "/version=", -1))


def _find_matching_files(
    df: DataFrame, key_lookup: LookupTable, condition: Column
) -> list[str]:
    key_matches_df = key_lookup.match(
        df.select(*key_lookup.keys, "_metadata.file_path")
    ).select("file_path")
    files_df = key_matches_df.union(
        df.filter(condition).select("_metadata.file_path")
    ).distinct()
    return sorted(
        name for (name,) in files_df.select(_relative_file_path("file_path")).collect()
    )
