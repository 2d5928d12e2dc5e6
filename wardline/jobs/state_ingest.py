"""Convert fixed-width state files to typed Parquet datasets and SQL tables."""

import hashlib
import itertools
import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import EMERGENCY, INPATIENT, SURGERY
from wardline.functions.missing import MISSING_VALUES
from wardline.functions.names import parse_state_and_source
from wardline.jobs.conversions import (
    CONVERSION_SETTINGS,
    DONE,
    NO_FILE,
    NO_SPEC,
    WRITING,
    Conversion,
    failed,
    parse_periods,
    parse_source,
    require_arguments,
)
from wardline.operators.fixed_width import (
    DATA_SUFFIX,
    NOTICE_LINES,
    infer_column_types,
    typed_records,
)
from wardline.operators.harmonize import union_all
from wardline.operators.layouts import (
    STATE_HEADING_LINES,
    STATE_SPEC_SUFFIX,
    state_layouts,
)
from wardline.session import run_concurrently, session_settings
from wardline.sources.datasets import (
    DATASET_SUFFIX,
    publish_dataset,
    publish_table,
    table_name,
    write_dataset,
)
from wardline.sources.filesystem import (
    exists,
    find_by_suffix,
    list_folder,
    read_text_file,
    write_text_file,
)
from wardline.sources.sizes import collect_metadata, create_metadata_df
from wardline.sources.text_files import read_data_lines, read_spec_lines

log = logging.getLogger(__name__)

STATE_SOURCES = (INPATIENT, EMERGENCY, SURGERY)
# Keeps query plans small and limits the work lost if the job is interrupted.
FILES_PER_BATCH = 32
LAYOUT_SCHEMA = (
    "dataset STRING, position INT, column_name STRING, start_col INT, end_col INT"
)


@dataclass(frozen=True)
class StateFormat:
    """Read options for state files. Column types are inferred from all values unless set in ``column_types``."""

    spec_heading_lines: int = STATE_HEADING_LINES
    notice_lines: int = NOTICE_LINES
    missing_values: Sequence[str] = MISSING_VALUES
    column_types: dict[str, str] = field(default_factory=dict)


DEFAULT_FORMAT = StateFormat()


@dataclass(frozen=True)
class _SourceFile:
    dataset: str
    records: DataFrame
    layout: list[Row]
    fingerprint: str


@dataclass
class StateArchive:
    """Converted datasets stored under ``folder/STATE/SOURCE``, with a ledger tracking their conversion status."""

    spark: SparkSession
    folder: str

    def path(self, dataset: str) -> str:
        """Return the dataset's output path."""
        return "/".join(
            [
                self.folder.rstrip("/"),
                *parse_state_and_source(dataset),
                dataset + DATASET_SUFFIX,
            ]
        )

    def entry(self, dataset: str) -> dict:
        """Return the dataset's ledger entry, or an empty dict if it is missing or truncated."""
        try:
            return json.loads(
                read_text_file(self.spark, self._entry_path(dataset)) or ""
            )
        except json.JSONDecodeError:
            return {}

    def record(
        self, conversion: Conversion, fingerprint: str | None = None
    ) -> Conversion:
        """Write a conversion result to the ledger and return it."""
        entry = json.dumps({**asdict(conversion), "fingerprint": fingerprint})
        write_text_file(self.spark, self._entry_path(conversion.dataset), entry)
        return conversion

    def is_finished(self, dataset: str, fingerprint: str) -> bool:
        """Return whether the dataset exists and was successfully converted with the same fingerprint."""
        entry = self.entry(dataset)
        is_recorded = (
            entry.get("status") == DONE and entry.get("fingerprint") == fingerprint
        )
        return is_recorded and exists(self.spark, self.path(dataset))

    def keep(self, dataset: str) -> Conversion:
        """Reuse a completed dataset and re-register its table, which may be missing from the catalog."""
        publish_table(self.spark, table_name(dataset), self.path(dataset))
        return Conversion(dataset, DONE, self.path(dataset))

    def publish(self, dataset: str, records: DataFrame, fingerprint: str) -> Conversion:
        """Replace a dataset and its table. Both remain unchanged until the new data is fully written."""
        path = self.path(dataset)
        table = table_name(dataset)
        self.record(Conversion(dataset, WRITING))
        publish_dataset(records, path, self.write)
        publish_table(self.spark, table, path, records.schema)
        log.info("Published %s as table %s.", path, table)
        return self.record(Conversion(dataset, DONE, path), fingerprint)

    def write(self, records: DataFrame, path: str) -> None:
        """Write a dataset's files."""
        write_dataset(records, path)

    def _entry_path(self, dataset: str) -> str:
        return f"{self.folder}/_ledger/{dataset}.json"


def ingest_state(
    spark: SparkSession,
    state: str,
    periods: str | Sequence[str],
    source: str,
    raw_dir: str,
    spec_dir: str,
    output_dir: str,
    resume: bool = False,
    file_format: StateFormat = DEFAULT_FORMAT,
) -> list[Conversion]:
    """Convert the given periods of one state and source; see :func:`convert_state_files`."""
    require_arguments(
        state=state, raw_dir=raw_dir, spec_dir=spec_dir, output_dir=output_dir
    )
    prefix = f"{state.strip().upper()}_{parse_source(source, STATE_SOURCES)}"
    datasets = [f"{prefix}_{period}_CORE" for period in parse_periods(periods)]
    return convert_state_files(
        raw_dir,
        spec_dir,
        StateArchive(spark, output_dir),
        datasets,
        resume,
        file_format,
    )


def convert_state_files(
    raw_dir: str,
    spec_dir: str,
    archive: StateArchive,
    datasets: Sequence[str] | None = None,
    resume: bool = False,
    file_format: StateFormat = DEFAULT_FORMAT,
) -> list[Conversion]:
    """Convert each ``NAME.asc`` under ``raw_dir``, or only the named datasets, using ``NAME.loc`` under ``spec_dir``.

    Files with no usable spec are reported as failed without stopping the other conversions. With
    ``resume``, datasets already converted from the same file, layout and format are skipped.
    """
    spark = archive.spark
    raw_files = _files_by_dataset(spark, raw_dir, DATA_SUFFIX)
    requested_datasets = sorted(raw_files) if datasets is None else list(datasets)
    layouts = _read_layouts(
        spark, spec_dir, requested_datasets, file_format.spec_heading_lines
    )
    results, pending = [], []
    with session_settings(spark, CONVERSION_SETTINGS):
        for dataset in requested_datasets:
            if dataset not in raw_files or dataset not in layouts:
                results.append(
                    archive.record(
                        failed(dataset, NO_SPEC if dataset in raw_files else NO_FILE)
                    )
                )
                continue
            fingerprint = _fingerprint(
                spark, raw_files[dataset], layouts[dataset], file_format
            )
            if resume and archive.is_finished(dataset, fingerprint):
                results.append(archive.keep(dataset))
            else:
                records = _read_records(
                    spark, raw_files[dataset], file_format.notice_lines
                )
                pending.append(
                    _SourceFile(dataset, records, layouts[dataset], fingerprint)
                )
        for batch in itertools.batched(pending, FILES_PER_BATCH):
            results += _convert_batch(archive, batch, file_format)
    return sorted(results, key=lambda result: requested_datasets.index(result.dataset))


def _convert_batch(
    archive: StateArchive, source_files: Sequence[_SourceFile], file_format: StateFormat
) -> list[Conversion]:
    """Infer column types for all files in a single pass, then write the datasets concurrently."""
    spark = archive.spark
    lines = union_all(
        [
            file.records.withColumn("dataset", F.lit(file.dataset))
            for file in source_files
        ]
    )
    layout_df = create_metadata_df(
        spark, [row for file in source_files for row in file.layout], LAYOUT_SCHEMA
    )
    inferred_types = {file.dataset: {} for file in source_files}
    for column in collect_metadata(
        infer_column_types(lines, layout_df, file_format.missing_values)
    ):
        inferred_types[column.dataset][column.column_name] = column.data_type

    def publish(source_file: _SourceFile) -> Conversion:
        data_types = inferred_types[source_file.dataset] | file_format.column_types
        typed_df = typed_records(
            source_file.records,
            source_file.layout,
            data_types,
            file_format.missing_values,
        )
        return archive.publish(source_file.dataset, typed_df, source_file.fingerprint)

    return run_concurrently(spark, publish, source_files)


def _files_by_dataset(
    spark: SparkSession, input_dir: str, suffix: str
) -> dict[str, str]:
    return {
        entry.name.removesuffix(suffix): entry.path
        for entry in find_by_suffix(spark, input_dir, suffix)
    }


def _read_layouts(
    spark: SparkSession, spec_dir: str, datasets: Sequence[str], header_lines: int
) -> dict[str, list[Row]]:
    spec_paths = _files_by_dataset(spark, spec_dir, STATE_SPEC_SUFFIX)
    spec_lines = read_spec_lines(
        spark, [spec_paths[dataset] for dataset in datasets if dataset in spec_paths]
    )
    layouts = defaultdict(list)
    for row in sorted(collect_metadata(state_layouts(spec_lines, header_lines))):
        layouts[row.dataset].append(row)
    return dict(layouts)


def _read_records(spark: SparkSession, path: str, notice_lines: int) -> DataFrame:
    return read_data_lines(spark, path, skip=notice_lines).filter(
        "trim(line_text) <> ''"
    )


def _fingerprint(
    spark: SparkSession, path: str, layout: list[Row], file_format: StateFormat
) -> str:
    """Hash the file metadata, layout and read options to detect when a file must be reconverted."""
    file_stats = [
        (entry.name, entry.size, entry.modified) for entry in list_folder(spark, path)
    ]
    return hashlib.sha256(
        json.dumps([file_stats, layout, asdict(file_format)], sort_keys=True).encode()
    ).hexdigest()
