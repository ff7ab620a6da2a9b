"""Reference implementation: process CSV uploads, XML forms and JSON batches sequentially with the standard library."""

import csv
import datetime
import json
import re
from decimal import Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.compare import read_table_rows
from tests.support.plain_equations import (
    TEMPLATE_DIMENSIONS,
    ReferenceDataset,
    sum_amounts,
    bare,
    extract_box_codes,
    group_by,
    is_medium,
    simple,
)

COLUMNS = (
    "boxc",
    "table_c",
    "row_map",
    "col",
    "z",
    "met",
    "cud",
    "tya",
    "mcy",
    "bas",
    "cps",
    "rcp",
    "rpr",
    "mcb",
)
SELECT_SUM = "SELECT SUM(sum_numeric_position)"


def load_equation_files(data_dir):
    for file in sorted(
        read_table_rows(data_dir, "equation_files"),
        key=lambda row: (row["uploaded_at"], row["file_name"]),
    ):
        lines = file["content"].removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        header, *records = list(
            csv.reader(line for line in lines if line.strip(" \t\r"))
        ) or [[]]
        parsed_records = [(0, None, None, "BAD_HEADER")]
        if {"aggregate_names", "equations"} <= set(header):
            parsed_records = []
            for record_no, fields in enumerate(records, 1):
                padded_fields = fields + [""] * len(header)
                name, equation = (
                    padded_fields[header.index(column)] or None
                    for column in ("aggregate_names", "equations")
                )
                status = (
                    "OK" if name and equation else "NO_EQUATION" if name else "NO_NAME"
                )
                parsed_records.append((record_no, name, equation, status))
        for values in parsed_records:
            record = dict(
                zip(
                    ("record_no", "aggregate_name", "equation", "status"),
                    values,
                    strict=True,
                )
            )
            yield {"file_name": file["file_name"], **record}


def stream_equation_uploads(data_dir):
    valid_records = (
        record for record in load_equation_files(data_dir) if record["status"] == "OK"
    )
    for name, records in group_by(
        valid_records, lambda record: record["aggregate_name"]
    ).items():
        equation = records[-1]["equation"]
        yield {
            "aggregate_name": name,
            "equation": equation,
            "category": "medium" if is_medium(equation) else "simple",
            "file_name": records[-1]["file_name"],
            "n_records": len(records),
        }


def build_sum_script(rows):
    clauses = []
    for column in ("table_c", "boxc", *COLUMNS[2:]):
        values = {row[column] for row in rows}
        predicates = [
            column + " = '" + value.replace("'", "''") + "'"
            for value in sorted(values - {None})
        ]
        clauses.append(
            "("
            + " OR ".join(predicates + [f"{column} IS NULL"] * (None in values))
            + ")"
        )
    return (
        f"{SELECT_SUM} FROM box_positions WHERE {' AND '.join(clauses)};"
        if rows
        else None
    )


def compile_and_publish_scripts(data_dir):
    mapping = _group_by_box(read_table_rows(data_dir, "box_mapping"))
    published_names = {
        entry["aggregate_name"]
        for entry in read_table_rows(data_dir, "script_registry")
    }
    for record in stream_equation_uploads(data_dir):
        if (
            record["category"] == "simple"
            and record["aggregate_name"] not in published_names
        ):
            codes = re.findall("[A-Za-z]+[0-9]+", record["equation"])
            yield {
                "aggregate_name": record["aggregate_name"],
                "original_equation": record["equation"],
                "box_codes": codes,
                "sql_query": build_sum_script(
                    [row for code in codes for row in mapping[code]]
                ),
            }


def _group_by_box(rows):
    return group_by(
        (row for row in rows if row["boxc"] is not None), lambda row: row["boxc"]
    )


def _read_form_files(data_dir):
    """Parse and return all form files, oldest first. Only valid files have a ``form_key``."""
    files = sorted(
        read_table_rows(data_dir, "mapping_forms"),
        key=lambda row: (row["modified_at"], row["file_name"]),
    )
    for file in files:
        file["named_right"] = re.fullmatch(r"[^/]*\.xml", file["file_name"]) is not None
        try:
            root = minidom.parseString(file["content"]).documentElement
        except ExpatError:
            continue
        if (
            file["named_right"]
            and root.hasAttribute("formName")
            and root.hasAttribute("version")
        ):
            file.update(
                name=root.getAttribute("formName"),
                version=root.getAttribute("version"),
                tag=root.tagName,
            )
            file["form_key"] = "Form_{name}_{version}-{tag}".format(**file)
            children = [
                child for child in root.childNodes if child.nodeName == "boxCodeMapping"
            ]
            file["elements"] = [dict(child.attributes.items()) for child in children]
            file["rows"] = [
                {name: element.get(name) or None for name in COLUMNS}
                for element in file["elements"]
            ]
    return files


def _get_valid_form_files(data_dir):
    return [file for file in _read_form_files(data_dir) if "form_key" in file]


def _deduplicate_form_files(data_dir):
    return [
        files[0]
        for files in group_by(
            _get_valid_form_files(data_dir), lambda file: file["form_key"]
        ).values()
    ]


def _get_latest_form_files(data_dir):
    return {file["name"]: file for file in _get_valid_form_files(data_dir)}.values()


def ingest_mapping_forms(data_dir):
    for file in _deduplicate_form_files(data_dir):
        for row_no, (row, element) in enumerate(
            zip(file["rows"], file["elements"], strict=True)
        ):
            other_attributes = sorted(
                f"{name}={value}"
                for name, value in element.items()
                if value and name not in COLUMNS
            )
            yield {
                "form_key": file["form_key"],
                "row_no": row_no,
                **row,
                "other_attributes": other_attributes,
            }


def resume_form_ingest(data_dir):
    earliest_by_key = {
        file["form_key"]: file for file in _deduplicate_form_files(data_dir)
    }
    for file in _read_form_files(data_dir):
        earliest_file = earliest_by_key.get(file.get("form_key"))
        if earliest_file:
            outcome = (
                "CREATED"
                if earliest_file["file_name"] == file["file_name"]
                else "EXISTS"
            )
        else:
            outcome = "UNUSABLE" if file["named_right"] else "IGNORED"
        first_run_cutoff = datetime.datetime(2025, 7, 1, tzinfo=datetime.timezone.utc)
        yield {
            "file_name": file["file_name"],
            "outcome": outcome,
            "form_key": file.get("form_key"),
            "created_in_run": earliest_file
            and (1 if earliest_file["modified_at"] < first_run_cutoff else 2),
            "n_rows": earliest_file and len(earliest_file["rows"]),
        }


def stream_form_ingest(data_dir):
    for file in _get_latest_form_files(data_dir):
        for row_no, row in enumerate(file["rows"]):
            yield {
                "form_name": file["name"],
                "row_no": row_no,
                "version": file["version"],
                **row,
            }


def values_from_forms(data_dir):
    dataset = ReferenceDataset(
        data_dir,
        [row for file in _get_latest_form_files(data_dir) for row in file["rows"]],
    )
    for name, equation in simple(data_dir).items():
        amounts = [
            position["sum_numeric_position"]
            for position in dataset.matching(extract_box_codes(equation), equation)
        ]
        non_null_amounts = [amount for amount in amounts if amount is not None]
        yield {
            "aggregate_name": name,
            "n_positions": len(amounts),
            "total": sum(non_null_amounts) if non_null_amounts else None,
        }


def merge_forms_into_mapping(data_dir):
    existing_mapping = _group_by_box(read_table_rows(data_dir, "box_mapping"))
    merged = {box: (rows, "KEPT", None) for box, rows in existing_mapping.items()}
    for file in _get_valid_form_files(data_dir):
        for box, rows in _group_by_box(file["rows"]).items():
            merged[box] = (
                rows,
                "REPLACED" if box in existing_mapping else "INSERTED",
                file["file_name"],
            )
    for rows, action, source_file in merged.values():
        for row_items in {tuple(row.items()) for row in rows}:
            yield {**dict(row_items), "action": action, "source_file": source_file}


def mapping_change_impact(data_dir):
    mappings = _group_by_box(read_table_rows(data_dir, "box_mapping")), _group_by_box(
        merge_forms_into_mapping(data_dir)
    )
    for name, equation in simple(data_dir).items():
        old_values, new_values = (
            {
                (column, bare(row[column]))
                for code in extract_box_codes(equation)
                for row in mapping[code]
                for column in TEMPLATE_DIMENSIONS
            }
            for mapping in mappings
        )
        for column, value in old_values ^ new_values:
            change = "GAINED" if (column, value) in new_values else "LOST"
            yield {
                "aggregate_name": name,
                "dimension": column,
                "bare_value": value,
                "change": change,
            }


def mapping_change_effect(data_dir):
    datasets = ReferenceDataset(data_dir), ReferenceDataset(
        data_dir, merge_forms_into_mapping(data_dir)
    )
    for name, equation in simple(data_dir).items():
        totals = [
            sum_amounts(dataset.matching(extract_box_codes(equation), equation))
            for dataset in datasets
        ]
        before, after = (Decimal(int(total * 100)) / 100 for total in totals)
        if before != after:
            yield {
                "aggregate_name": name,
                "total_before": before,
                "total_after": after,
                "difference": after - before,
            }


def form_version_diff(data_dir):
    def to_row_set(rows, normalize):
        return {tuple(map(normalize, row.values())) for row in rows}

    for files in group_by(
        _deduplicate_form_files(data_dir), lambda file: (file["name"], file["tag"])
    ).values():
        for old_file, new_file in zip(files, files[1:], strict=False):
            old_mapping = _group_by_box(old_file["rows"])
            new_mapping = _group_by_box(new_file["rows"])
            for box in set(old_mapping) | set(new_mapping):
                if not old_mapping[box] or not new_mapping[box]:
                    change = "ADDED" if new_mapping[box] else "REMOVED"
                elif to_row_set(old_mapping[box], repr) == to_row_set(
                    new_mapping[box], repr
                ):
                    continue
                else:
                    change = (
                        "RELABELLED"
                        if to_row_set(old_mapping[box], bare)
                        == to_row_set(new_mapping[box], bare)
                        else "RECODED"
                    )
                key_fields = {"form_key": new_file["form_key"], "boxc": box}
                yield {
                    **key_fields,
                    "previous_version": old_file["version"],
                    "change": change,
                }


def form_attribute_inventory(data_dir):
    for name, files in group_by(
        _get_valid_form_files(data_dir), lambda file: file["name"]
    ).items():
        elements = [element for file in files for element in file["elements"]]
        for attribute in set().union(*elements):
            non_empty_values = [
                element[attribute] for element in elements if element.get(attribute)
            ]
            yield {
                "form_name": name,
                "attribute": attribute,
                "n_files": sum(
                    any(attribute in element for element in file["elements"])
                    for file in files
                ),
                "n_filled": len(non_empty_values),
                "n_unfilled": len(elements) - len(non_empty_values),
                "n_values": len(set(non_empty_values)),
                "known": attribute in COLUMNS,
            }


def append_entry_batches(data_dir):
    def build_entry_row(ids, entry, equation, script):
        return {
            **dict(zip(("entry_id", "batch_id", "entry_no"), ids, strict=True)),
            "aggregate_name": entry.get("aggregate_name"),
            "original_equation": (equation or {}).get("original_equation"),
            "box_codes": (equation or {}).get("box_codes"),
            "sql_query": script,
            "prompt_version": entry.get("prompt_version"),
            "desk": entry.get("desk"),
        }

    for entry in read_table_rows(data_dir, "script_registry"):
        yield build_entry_row(
            (entry["entry_id"], None, None),
            entry,
            entry["equation"],
            entry["sql_query"],
        )
    for batch_id, payload in {
        row["batch_id"]: row["payload"]
        for row in read_table_rows(data_dir, "entry_batches")
    }.items():
        try:
            entries = json.loads(payload or "")
        except ValueError:
            continue
        if isinstance(entries, list) and all(
            isinstance(entry, dict) for entry in entries
        ):
            for entry_no, entry in enumerate(entries, 1):
                script = entry.get("SQL_Query") and entry["SQL_Query"].replace(
                    "SELECT *", SELECT_SUM
                )
                yield build_entry_row(
                    (None, batch_id, entry_no), entry, entry.get("Equation"), script
                )
