"""Reader for folders of small pickled pandas DataFrames, the legacy storage format of the fleet tables."""

import io
import posixpath
from collections.abc import Collection, Iterator, Mapping, Sequence
from urllib.parse import unquote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulcast.functions.values import nullify_non_finite
from haulcast.sources.folders import Folder

SUFFIX = ".pkl"


def _to_arrow_array(values: pd.Series, data_type: pa.DataType) -> pa.Array:
    if pa.types.is_string(data_type):
        values = values.astype(object).map(str, na_action="ignore").astype(object)
    return pa.array(values, from_pandas=True).cast(
        data_type, safe=not pa.types.is_timestamp(data_type)
    )


def _align_to_schema(
    pdf: pd.DataFrame, schema: pa.Schema, aliases: Mapping[str, Sequence[str]]
) -> list[pa.Array]:
    """Order and cast columns to match `schema`. Missing columns are null-filled and extra columns are dropped."""
    columns = []
    for field in schema:
        matches = [
            name
            for name in (field.name, *aliases.get(field.name, ()))
            if name in pdf.columns
        ]
        columns.append(
            _to_arrow_array(pdf[matches[0]], field.type)
            if matches
            else pa.nulls(len(pdf), field.type)
        )
    return columns


def _read_pickle_files(folder: Folder, names: Collection[str] | None) -> DataFrame:
    """Read each pickle's URI and content. `names` are matched before any file is opened and must not need escaping."""
    reader = folder.spark.read.format("binaryFile").option(
        "pathGlobFilter", f"*{SUFFIX}"
    )
    if names is None:
        return (
            reader.option("recursiveFileLookup", True)
            .load(folder.path)
            .select("_metadata.file_path", "content")
        )
    parents = [folder / parent for parent in sorted(set(map(posixpath.dirname, names)))]
    depths = {name.count("/") + 1 for name in names}
    quoted_names = ", ".join(f"'{name}{SUFFIX}'" for name in names)
    name_filter = " OR ".join(
        f"substring_index(_metadata.file_path, '/', -{depth}) IN ({quoted_names})"
        for depth in depths
    )
    files_df = reader.load([parent.path for parent in parents if parent.exists()])
    return files_df.where(name_filter or "false").select(
        "_metadata.file_path", "content"
    )


def read_pickled_frames(
    folder: Folder,
    schema: StructType,
    *,
    trusted: bool = False,
    skip_corrupt: bool = False,
    aliases: Mapping[str, Sequence[str]] | None = None,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Deserialize all `.pkl` files under `folder` on the executors, or only the existing files listed in `names`.

    Rows have `file_path` (relative, without the suffix), `error`, their `row_no` in the file and the columns of
    `schema`. A corrupt file fails the job; with `skip_corrupt` it yields one row with `error` set instead.

    Unpickling can execute arbitrary code, so the caller must mark the folder as `trusted`.
    """
    if not trusted:
        raise PermissionError(
            f"Loading a pickle can run arbitrary code; pass trusted=True if {folder.path} is safe"
        )
    root = folder.absolute_path().rstrip("/") + "/"
    output_schema = StructType(
        [*StructType.fromDDL("file_path string, error string, row_no long"), *schema]
    )
    data_schema = to_arrow_schema(schema)

    def decode_file(uri: str, content: bytes) -> pa.Table:
        name, error = (
            unquote(urlsplit(uri).path).removeprefix(root).removesuffix(SUFFIX),
            None,
        )
        try:
            columns = _align_to_schema(
                pd.read_pickle(io.BytesIO(content)), data_schema, aliases or {}
            )
        except Exception as exc:
            # A corrupt pickle can raise any exception type.
            if not skip_corrupt:
                raise ValueError(
                    f"{name}{SUFFIX} is not a readable data frame"
                ) from exc
            columns, error = [pa.nulls(1, field.type) for field in data_schema], repr(
                exc
            )
        metadata_columns = [
            pa.repeat(pa.scalar(value, pa.string()), len(columns[0]))
            for value in (name, error)
        ]
        return pa.table(
            [*metadata_columns, np.arange(len(columns[0])), *columns],
            names=output_schema.names,
        )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [
                decode_file(uri.as_py(), content.as_py())
                for uri, content in zip(*batch.columns, strict=True)
            ]
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return nullify_non_finite(
        _read_pickle_files(folder, names).mapInArrow(decode_batches, output_schema)
    )
