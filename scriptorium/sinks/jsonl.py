"""JSON-lines sinks: datasets are folders of part files written by the tasks in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> int:
    """Write rows as UTF-8 JSON lines (non-ASCII written as is; null fields left out).

    ``append`` adds part files next to the earlier ones; ``overwrite`` replaces the
    folder. Returns the number of records written, counted while writing (no second pass).
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    obs = Observation("written")
    counted = df.observe(obs, F.count(F.lit(1)).alias("n"))
    counted.write.mode(mode).option("encoding", "UTF-8").option("ignoreNullFields", "true").json(path)
    return int(obs.get["n"])


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new snapshot folder; fails if it exists, so an input is never overwritten."""
    df.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)


def read_jsonl(spark, path: str, schema, mode: str = "PERMISSIVE") -> DataFrame:
    """Read a JSON-lines folder with an explicit schema (``FAILFAST`` to fail on a bad line)."""
    return spark.read.schema(schema).option("mode", mode).json(path)


EXPORTED = "doc_key string, source_format string, path string, n_bytes long"


def _write_texts(folder: str):
    def run(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        made: set = set()
        for pdf in batches:
            out = []
            for key, fmt, text in zip(pdf["doc_key"], pdf["source_format"], pdf["markdown"]):
                sub = f"{root.rstrip('/')}/{fmt}"
                if sub not in made:
                    filesystem.create_dir(sub, recursive=True)
                    made.add(sub)
                data = (text or "").encode("utf-8")
                with filesystem.open_output_stream(f"{sub}/{key}.md") as f:
                    f.write(data)
                out.append((key, fmt, f"{folder.rstrip('/')}/{fmt}/{key}.md", len(data)))
            yield pd.DataFrame(out, columns=["doc_key", "source_format", "path", "n_bytes"])
    return run


def export_markdown(df: DataFrame, folder: str) -> DataFrame:
    """Export one file ``<folder>/<source_format>/<doc_key>.md`` per row of a
    (doc_key, source_format, markdown) table.

    The tasks write the files themselves through the Arrow file-system layer (local, HDFS
    or object store), so no text passes through the driver; rewriting a file on a task
    retry gives the same bytes. Returns the table of files written (lazy: it runs when
    an action reads it).
    """
    rows = df.select("doc_key", "source_format", "markdown")
    return rows.mapInPandas(_write_texts(folder), EXPORTED)
