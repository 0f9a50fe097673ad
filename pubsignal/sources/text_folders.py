"""Labelled corpora as folders of plain text files in any charset.

``<root>/<label>/<doc_key>.txt`` holds a document's text and nothing else.
Spark's own file sources know few charsets, pass over empty files and end every
text file with a line break, so the format ``text_folders`` reads and writes
these files itself.
"""

from __future__ import annotations

import codecs
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

COLUMNS = ["doc_key", "label", "text"]
# What one task reads at most, unless a single file is larger.
TASK_BYTES = 64 << 20
TASK_FILES = 10_000
BATCH_BYTES = 8 << 20


def file_name(value: str | None) -> str:
    """``value`` as the name of a file or folder that Spark doesn't take for a hidden one."""
    if not value:
        raise ValueError("labels and document keys must not be null or empty")
    name = quote(value, safe=" ")
    return f"%{ord(name[0]):02X}{name[1:]}" if name[0] in "._" else name


class FolderWriter(DataSourceArrowWriter):
    """Writes below a hidden folder, which the commit moves into place label by label.

    A repeated task writes the same files again, each under a hidden name
    first, so neither a lost executor nor a late one leaves half a file.
    """

    def __init__(self, root: str, charset: str):
        self.root, self.charset = root, charset
        self.hidden = f"_writing-{uuid.uuid4().hex}"

    def _open(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)

    def write(self, iterator: Iterator[RecordBatch]) -> WriterCommitMessage:
        store, root = self._open()
        folders = set()
        for batch in iterator:
            for label, key, text in zip(*(batch.column(c).to_pylist() for c in ("label", "doc_key", "text"))):
                folder = posixpath.join(root, self.hidden, file_name(label))
                if folder not in folders:
                    store.create_dir(folder, recursive=True)
                    folders.add(folder)
                unfinished = posixpath.join(folder, f".{uuid.uuid4().hex}")
                with store.open_output_stream(unfinished, compression=None) as file:
                    file.write((text or "").encode(self.charset, "replace"))
                store.move(unfinished, posixpath.join(folder, f"{file_name(key)}.txt"))
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = self._open()
        hidden = posixpath.join(root, self.hidden)
        store.create_dir(hidden, recursive=True)
        folders = store.get_file_info(fs.FileSelector(hidden))
        taken = [f.base_name for f in folders
                 if store.get_file_info(posixpath.join(root, f.base_name)).type != fs.FileType.NotFound]
        if taken:
            raise FileExistsError(f"{self.root} already has folders for {', '.join(sorted(taken))}")
        for folder in folders:
            store.move(folder.path, posixpath.join(root, folder.base_name))
        store.delete_dir(hidden)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = self._open()
        hidden = posixpath.join(root, self.hidden)
        if store.get_file_info(hidden).type == fs.FileType.Directory:
            store.delete_dir(hidden)


@dataclass
class Files(InputPartition):
    paths: list[str]


class FolderReader(DataSourceReader):
    """Lists the files once and deals them to tasks by size and number."""

    def __init__(self, root: str, charset: str):
        self.root, self.charset = root, charset

    def partitions(self) -> list[Files]:
        store, root = fs.FileSystem.from_uri(self.root)
        tasks, size = [Files([])], 0
        for file in store.get_file_info(fs.FileSelector(root, recursive=True)):
            inside = posixpath.relpath(file.path, root).split("/")
            if (file.type != fs.FileType.File or len(inside) == 1 or not file.path.endswith(".txt")
                    or any(p[0] in "._" for p in inside)):
                continue
            if tasks[-1].paths and (size + file.size > TASK_BYTES or len(tasks[-1].paths) == TASK_FILES):
                tasks.append(Files([]))
                size = 0
            tasks[-1].paths.append(file.path)
            size += file.size
        return tasks

    def read(self, partition: Files) -> Iterator[RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.root)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_stream(path, compression=None) as file:
                raw = file.read()
            folder, name = path.split("/")[-2:]
            rows.append((unquote(name.removesuffix(".txt")), unquote(folder), raw.decode(self.charset, "replace")))
            size += len(raw)
            if size > BATCH_BYTES:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple[str, str, str]]) -> RecordBatch:
    return RecordBatch.from_pylist([dict(zip(COLUMNS, row)) for row in rows])


class TextFolders(DataSource):
    """The format ``text_folders``: a path and a ``charset`` (UTF-8 unless given)."""

    @classmethod
    def name(cls) -> str:
        return "text_folders"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in COLUMNS)

    def _place(self) -> tuple[str, str]:
        return self.options["path"], codecs.lookup(self.options.get("charset", "UTF-8")).name

    def reader(self, schema: StructType) -> FolderReader:
        return FolderReader(*self._place())

    def writer(self, schema: StructType, overwrite: bool) -> FolderWriter:
        return FolderWriter(*self._place())


def write_text_folders(corpus: DataFrame, root: str, charset: str = "UTF-8") -> None:
    """Write every document of (doc_key, label, text) as one file in its label's folder.

    A null text gives an empty file, and a character that the charset lacks
    one question mark.  Of rows with one label and key, one file stays.  Fails
    if ``root`` already has a folder for one of the labels.  ``root`` is on a
    file system that can rename folders and that pyarrow opens, such as HDFS.
    """
    corpus.sparkSession.dataSource.register(TextFolders)
    corpus.select(COLUMNS).write.format("text_folders").mode("append").option("charset", charset).save(root)


def read_text_folders(spark: SparkSession, root: str, charset: str = "UTF-8") -> DataFrame:
    """Every ``.txt`` file in the folders below ``root`` as (doc_key, label, text).

    The key is the file's name, the label that of its folder, and the text all
    of its content, with U+FFFD for bytes that the charset doesn't have.
    Folders that other programs wrote can be read as well; files and folders
    whose names begin with a dot or an underscore are passed over.
    """
    spark.dataSource.register(TextFolders)
    return spark.read.format("text_folders").option("charset", charset).load(root)
