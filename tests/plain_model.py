"""Brute-force, pure-Python reference implementation of the import, used to verify the Spark jobs."""

import re
from dataclasses import dataclass, field
from itertools import groupby

from quayside.functions.csv_text import NULL_MARKERS
from quayside.queries.statements import load_statement
from quayside.schemas import CANONICAL_COLUMNS, ORDER_NUMBER, REQUIRED_COLUMNS
from tests.support import load_table, run_sql


def split_csv(text):
    """Parse CSV text into records one character at a time. Return None if a quote is unterminated."""
    records, cells, raw, state = [], [""], "", "start"
    for token in re.findall(r"(?s)\r\n|.", text) + ["\n"]:
        if state == "quoted":
            state = "closed" if token == '"' else state
            cells[-1] += "" if token == '"' else token
        elif token == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif token.endswith("\n"):
            records += [cells] if raw.strip(" \t") else []
            cells, raw, state = [""], "", "start"
            continue
        elif token == ",":
            cells, state = [*cells, ""], "start"
        else:
            cells[-1], state = cells[-1] + token, "plain"
        raw += token
    return None if state == "quoted" else records


def read_csv(path, content):
    """Return a file's encoding, header and data rows. The header is None if the file cannot be parsed."""
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    header, *rows = (path.endswith(".csv") and split_csv(text)) or [None]
    if header is None or any(any(row[len(header) :]) for row in rows):
        return encoding, None, []
    padded = ((row + [""] * len(header))[: len(header)] for row in rows)
    return (
        encoding,
        header,
        [
            [None if cell in ("", *NULL_MARKERS) else cell for cell in row]
            for row in padded
        ],
    )


def csv_cells(files):
    """Yield (path, row_no, position, encoding, header, value) for each cell in the given (path, bytes) pairs."""
    for path, content in files:
        encoding, header, rows = read_csv(path, content)
        for row_no, row in enumerate(rows, 1):
            yield from (
                (path, row_no, i + 1, encoding, header[i], value)
                for i, value in enumerate(row)
            )


@dataclass
class File:
    path: str
    name: str
    landed_at: object
    n_bytes: int
    sender: dict
    header: list | None
    rows: list
    sources: dict = field(default_factory=dict)
    lines: list = field(default_factory=list)

    @property
    def partner_id(self):
        return self.sender["partner_id"]

    @property
    def template(self):
        return self.sender["headers"].split("|")

    def empty_columns(self):
        return [
            name
            for name in REQUIRED_COLUMNS
            if not any(line[name] for line in self.lines)
        ]

    def recorded_numbers(self):
        if self.sender["po_header"] not in self.header:
            return []
        index = self.header.index(self.sender["po_header"])
        return [
            (row_no, row[index])
            for row_no, row in enumerate(self.rows, 1)
            if row[index]
        ]


class ReferenceModel:
    def __init__(self, folder):
        self.folder = folder
        self.countries, self.states, format_details = (
            sorted(load_table(folder, name), key=lambda row: row["id"])
            for name in ("countries", "states", "format_details")
        )
        self.spellings = {
            name: [
                row["header_name"].replace(" ", "")
                for row in format_details
                if row["normalized_name"] == name
            ]
            + [name]
            for name in CANONICAL_COLUMNS
        }
        self.ledger = {row["file_name"] for row in load_table(folder, "file_ledger")}
        self.listed = {
            (row["partner_id"], row["sku"])
            for row in load_table(folder, "allowed_skus")
        }
        self.restricted = {partner_id for partner_id, _ in self.listed}
        self.accounts = dict(
            run_sql(folder, load_statement("international_accounts"))[1]
        )
        columns, senders = run_sql(folder, load_statement("partner_config"))
        senders = {f"{row[0]}/orders": dict(zip(columns, row)) for row in senders}
        self.files, self.stranded_files = [], []
        for row in load_table(folder, "landing_files"):
            landing_dir, _, name = row["file_path"].rpartition("/")
            if name and landing_dir in senders:
                self.files.append(self._open(row, name, senders[landing_dir]))
            else:
                unknown_sender = {"partner_id": None, "partner_name": None}
                sender = senders.get(
                    f"{row['file_path'].split('/')[0]}/orders", unknown_sender
                )
                self.stranded_files.append(self._open(row, name, sender))
        self.files.sort(key=lambda file: (file.sender["partner_name"], file.partner_id))
        self.reasons = self.verdicts(self.files, set(self.ledger))
        self.valid_files = self.files_with(None)

    def files_with(self, reason):
        return [file for file in self.files if self.reasons[file.path] == reason]

    def verdicts(self, files, seen_names):
        """Map each path to its rejection reason, or None if valid. Add valid file names to ``seen_names``."""
        reasons = {}
        for file in files:
            failures = {
                "File is empty": not file.n_bytes,
                "File is not a csv": not file.name.endswith(".csv"),
                "There was an error checking the template": file.header is None,
                "File does not follow template": file.header != file.template,
                "File is a duplicate": file.name in seen_names,
                **{f"Column {name} is empty": True for name in file.empty_columns()},
            }
            reasons[file.path] = next(filter(failures.get, failures), None)
            if reasons[file.path] is None:
                seen_names.add(file.name)
        return reasons

    def orders(self, valid_files, run_time):
        """Build one run's orders as dictionaries that include their items and outcome."""
        lines = [
            line for file in valid_files for line in file.lines if line["is_accepted"]
        ]
        lines.sort(key=lambda line: (line[ORDER_NUMBER], line["place"]))
        return [
            self._order(list(group), run_time)
            for _, group in groupby(lines, lambda line: line[ORDER_NUMBER])
        ]

    def stored_in_turn(self, runs):
        """Yield the orders stored by a sequence of (files, run_time) runs."""
        seen_names = set(self.ledger)
        for files, run_time in runs:
            reasons = self.verdicts(files, seen_names)
            orders = self.orders(
                [file for file in files if not reasons[file.path]], run_time
            )
            yield from (order for order in orders if order["outcome"] == "stored")

    def _open(self, row, name, sender):
        _, header, rows = read_csv(name, row["file_bytes"])
        header = header and [cell.replace(" ", "") for cell in header]
        file = File(
            row["file_path"],
            name,
            row["landed_at"],
            len(row["file_bytes"]),
            sender,
            header,
            rows,
        )
        for column, aliases in self.spellings.items():
            if matched_indexes := [
                header.index(alias) for alias in aliases if alias in (header or [])
            ]:
                file.sources[column] = matched_indexes[0]
        for row_no, cells in enumerate(rows, 1):
            if any(cells):
                line = dict.fromkeys(CANONICAL_COLUMNS, "") | {
                    c: cells[i] or "" for c, i in file.sources.items()
                }
                line |= {
                    "file_path": file.path,
                    "row_no": row_no,
                    "partner_id": file.partner_id,
                }
                line |= {
                    "place": (sender["partner_name"], name, row_no),
                    "where": self._locate(line),
                }
                file.lines.append(line | {"is_accepted": _is_valid_line(line)})
        return file

    def _locate(self, line):
        country, state = (
            re.sub("[^A-Za-z]", "", line[column]) for column in ("country", "state")
        )
        variants = {country.upper(), country.capitalize()}
        supported_ids = {row["country_id"] for row in self.states}
        matches = [
            c
            for c in self.countries
            if c["id"] in supported_ids and variants & set(list(c.values())[1:])
        ]
        if not matches:
            return dict.fromkeys(("country", "state", "country_id", "state_id"))
        states = [row for row in self.states if row["country_id"] == matches[0]["id"]]
        codes_by_name = {row["name"]: row["code"] for row in states}
        code = (
            codes_by_name.get(state.capitalize(), state) if state[2:] else state.upper()
        )
        state_id = min(
            (row["id"] for row in states if row["code"] == code), default=None
        )
        country_code = matches[0]["two_letter_code"]
        country_id = matches[0]["id"]
        return {
            "country": country_code,
            "state": code,
            "country_id": country_id,
            "state_id": state_id,
        }

    def _order(self, lines, run_time):
        order = lines[0] | lines[0]["where"] | _cleanse_line(lines[0], run_time)
        partner_id = order["partner_id"]
        all_items = {
            line["sku"].replace(" ", ""): int(line["quantity"]) for line in lines
        }
        is_unrestricted = partner_id not in self.restricted
        items = {
            sku: n
            for sku, n in all_items.items()
            if is_unrestricted or (partner_id, sku) in self.listed
        }
        is_excluded = any(
            row["is_excluded"] and row["code"] == order["state"] for row in self.states
        )
        account = self.accounts.get(partner_id) if is_excluded else partner_id
        outcomes = {
            "emptied": not items,
            "unable": account is None,
            "quarantined": len(order["address"]) > 255
            or not all(-(2**31) <= n < 2**31 for n in items.values()),
            "stored": True,
        }
        return order | {
            "every_item": all_items,
            "items": items,
            "n_items": len(items),
            "total_quantity": sum(items.values()),
            "account": account,
            "outcome": next(filter(outcomes.get, outcomes)),
            "date_added": run_time,
        }


def _is_valid_line(line):
    return bool(
        all(line[name] for name in (ORDER_NUMBER, "customer_first_name", "address_1"))
        and re.search("[A-Za-z ]", line["city"])
        and line["where"]["state"] != ""
        and re.fullmatch("[A-Za-z0-9/ -]+", line["sku"])
        and re.fullmatch(r"\s*[+-]?\d+\s*", line["quantity"], re.ASCII)
        and -(2**63) <= int(line["quantity"]) < 2**63
    )


def _cleanse_line(line, run_time):
    city = "".join(re.findall("[A-Za-z ]", line["city"]))
    digits = "".join(re.findall("[0-9]", line["phone"]))
    return {
        "purchase_order_date": line["purchase_order_date"] or str(run_time),
        "customer_first_name": line["customer_first_name"].title(),
        "customer_last_name": line["customer_last_name"].title(),
        "address": " ".join(filter(None, (line["address_1"], line["address_2"]))),
        "city": city if re.search("[a-z]", city) else city.title(),
        "zip": line["zip"].zfill(5)[:5],
        "phone": str(int(digits)) if digits else line["phone"],
    }
