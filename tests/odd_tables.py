"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the malformed files and conversations. Values are sampled from
short lists so that ties, duplicates, boundary timestamps and sentinel values often coincide.
Keys are skewed: the first key in each list accounts for over a third of the rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_tables

COUNTRIES = ["KE"] * 4 + ["UG"]
FILE_PATHS = ["hot.json"] * 8 + [
    "a/x.json",
    "b/x.json",
    "a+b c%20.json",
    "_draft.json",
    "é/.x.json",
]
FILE_PATHS += [f"more/{n}.json" for n in range(9)]
REGISTRATION_NUMBERS = ["R-1"] * 8 + ["r-1", "R-1 ", "", "N/A", "7", "É", "𝒳", "～"]
REGISTRATION_NUMBERS += [f"S-{n}" for n in range(6)]
MEMORY_SIZES = [
    "\t+2\n",
    "0",
    "-1",
    "2.5",
    "five",
    "",
    None,
    "9" * 30,
    "001",
    "٤",
    "1\n2",
]
EMAILS = [" A@example.test\t", "a@example.test", "b@example.test", "X"]
RUN_STATES = ["SUCCEEDED", "SUCCEEDED", "FAILED", "FAILED", "SKIPPED", "failed"]
OLD = datetime(1900, 1, 1)

SQL_TEMPLATES = [
    "SELECT * FROM {table} WHERE registration_date > '2020-01-01';",
    "select name from {table}",
    "SELECT name FROM {table} LIMIT 70;",
    "SELECT status, COUNT(*) AS n\nFROM {table}\nGROUP BY status ORDER BY n DESC;",
    "SELECT * FROM {table} WHERE status = 'it''s 12' LIMIT 5",
    "SELECT revenue FROM {table};",
    "SELECT name FROM KE_ANALYSIS;",
    "SELECT name FROM {table} WHERE name LIKE '%;",
]
QUESTION_VARIANTS = [
    "How many?",
    " how  MANY ",
    "how many\t??",
    "{x} 100% é",
    "?",
    "",
    None,
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    generator = EdgeCaseRowGenerator(seed)
    query_log = generator.repeated(generator.query_log())
    questions = generator.questions()
    return write_tables(
        data_dir,
        stage_files=generator.repeated([generator.upload(n) for n in range(260)]),
        raw_documents=generator.repeated([generator.raw_row() for _ in range(110)]),
        raw_changes=[
            {**generator.change(n), **generator.raw_row()} for n in range(220)
        ],
        businesses=generator.repeated(
            [generator.business(REGISTRATION_NUMBERS[:-3]) for _ in range(90)]
        ),
        business_changes=[
            {**generator.change(n), **generator.business(REGISTRATION_NUMBERS)}
            for n in range(110)
        ],
        analysis_businesses=generator.repeated(
            [generator.business(REGISTRATION_NUMBERS) for _ in range(20)]
        ),
        task_runs=generator.repeated([generator.run(n) for n in range(200)]),
        table_columns=[
            {
                "table_name": table,
                "ordinal": ordinal,
                "column_name": name,
                "data_type": "STRING",
            }
            for table in (
                "KE_DATA",
                "UG_DATA",
                "ZM_DATA",
                "KE_ANALYSIS",
                "ke_DATA",
                "KEN_DATA",
            )
            for ordinal, name in ((10, "{status}"), (2, "name"), (1, "100%"))
        ],
        agent_sessions=[
            {
                "session_id": session_id,
                "user_id": 1,
                "started_at": OLD,
                "memory_size": size,
            }
            for session_id, size in enumerate(MEMORY_SIZES, start=1)
        ],
        query_log=query_log,
        questions=generator.repeated(questions),
        model_replies=generator.repeated(
            [r for question in questions for r in generator.replies(question)]
        ),
    )


class EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def any(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases):
        return (
            default if self.random.random() < 0.88 else self.random.choice(edge_cases)
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def near(self, base_time: datetime, step: timedelta, max_steps: int) -> datetime:
        """Shift ``base_time`` by a random number of steps, with up to a microsecond of jitter."""
        jitter = timedelta(microseconds=self.any(0, 0, 0, 1, -1))
        return base_time + step * self.random.randint(-max_steps, max_steps) + jitter

    def document(self) -> str:
        entity = {
            "id": self.mostly(5, "5", -1, None, 4.5, "B7", 2**63),
            "entity_type": self.mostly("business", None, "X"),
            "dataset_id": self.mostly(None, -1, -0.5, "2.5", True),
            "uuid": self.any("u1", "u2", None),
            "inserted_at": self.mostly(
                "2023-03-12T02:30:00",
                "2023-03-12 02:30:00+03:00",
                "2023-03-12",
                1678588200,
            ),
            "updated_at": self.mostly(
                None, "1900-01-01T00:00:00Z", "2023-01-01T10:00:00.5", ""
            ),
        }
        document = {
            "registration_number": self.mostly(
                self.any(*REGISTRATION_NUMBERS), None, 7, True
            ),
            "id": self.mostly(1, "1", 1.4, None, "n/a"),
            "name": self.mostly("Acme", "acme ", None, "X", [1, 2], 'a"b\\c'),
            "email": self.mostly(None, "X", "a@example.test"),
            "registration_date": self.mostly(
                "2020-01-02", "2020-01-01", "2021-02-30", "2020-1-2"
            ),
            "status": self.any("active", "active", "dormant"),
            "verified": self.any(
                None, False, self.any("No", "Y", 0, 2, "2", 0.0, "maybe")
            ),
            "entity": self.mostly(entity, "unlinked", None, [entity]),
        }
        extra_fields = self.mostly(
            {}, {"a.b": 1, "a": {"b": 2, "c": {"d": {}}}}, {"Name": "{"}, {"": []}
        )
        return json.dumps(
            self.mostly({**document, **extra_fields}, [document], 404, None, "text")
        )

    def file_text(self) -> str:
        first_doc = self.document()
        second_doc = self.document()
        return self.any(
            first_doc,
            first_doc,
            first_doc + "\n",
            self.any(
                json.dumps(json.loads(first_doc), indent=2),
                json.dumps(json.loads(first_doc), indent=2)[:-9],
                f"{first_doc}\r\n\r\n{second_doc}\r\n{second_doc}\r\n",
                f"{{broken\r\r\n \t\n{first_doc}\n{second_doc} trailing",
                f"{first_doc}{second_doc}",
                f"{first_doc}]",
                f"{first_doc},{second_doc}",
                "",
                " \r\n",
                "<html>\n</html>",
            ),
        )

    def file(self) -> dict:
        file_name = self.any(
            self.any(*FILE_PATHS),
            self.any(*FILE_PATHS),
            f"rare/{self.any(*range(70))}.json",
        )
        return {"country": self.any(*COUNTRIES), "file_name": file_name}

    def modified(self) -> datetime:
        return datetime(2024, 2, 23) + timedelta(
            seconds=self.any(-1, 0, 0, 1, 300, -9e5, 9e5)
        )

    def upload(self, row_index: int) -> dict:
        return {
            **self.file(),
            "upload_id": row_index * 37 % 1009,
            "landed_at": self.near(datetime(2024, 3, 1), timedelta(minutes=2.5), 16),
            "last_modified": self.modified(),
            "file_text": self.file_text(),
        }

    def raw_row(self) -> dict:
        return {
            **self.file(),
            "s3_last_modified": self.mostly(self.modified(), None),
            "load_timestamp": self.near(datetime(2024, 3, 1), timedelta(days=10), 1),
            "raw_data": self.mostly(
                self.document(), None, "{broken", self.document() + " x"
            ),
        }

    def change(self, row_index: int) -> dict:
        return {
            "change_id": row_index * 37 % 1009,
            "committed_at": self.mostly(
                datetime(2024, 2, self.any(6, 8, 9, 11, 14, 15, 18)),
                datetime(2024, 3, 2),
            ),
            "change_action": self.any("INSERT", "INSERT", "DELETE"),
            "is_update": self.any(True, True, False),
        }

    def business(self, registration_numbers: list[str]) -> dict:
        timestamps = [None, datetime(2024, 1, 5), datetime(2024, 1, 11)]
        return {
            "country": self.any(*COUNTRIES),
            "registration_number": self.any(*registration_numbers),
            "business_id": self.mostly(1, None, -1),
            "business_type_slug": self.mostly(None, "charity", "X"),
            "name": self.mostly("Acme", None, "𝒳", "～"),
            "email": self.mostly(None, *EMAILS),
            "phone_number": self.mostly(None, "555-0100", "(555) 0100", "555010"),
            "registration_date": self.mostly(
                date(2020, 1, 2),
                None,
                date(2019, 1, 31),
                date(2020, 1, 1),
                date(2030, 1, 1),
            ),
            "status": self.any(
                "active", "active", "dormant", self.any(" Active\t", "", None)
            ),
            "verified": self.any(None, False, False, True),
            "entity_id": 5,
            "entity_type": self.mostly("business", None),
            "dataset_id": self.mostly(None, -1),
            "entity_inserted_at": datetime(2023, 3, 12, 2, 30),
            "entity_updated_at": self.mostly(None, OLD),
            "entity_uuid": self.any("u1", "u2", None),
            "inserted_at": self.any(*timestamps),
            "updated_at": self.any(*timestamps),
            "raw_load_timestamp": self.any(*timestamps),
        }

    def run(self, row_index: int) -> dict:
        scheduled_time = self.near(datetime(2024, 3, 10, 1), timedelta(minutes=5), 25)
        started_at = self.near(scheduled_time, timedelta(minutes=5), 1)
        task_name = self.any("stage_to_raw", "raw_to_curated", "curated_to_analysis")
        return {
            "run_id": row_index * 37 % 1009,
            "deployment_id": self.any(1, 1, 1, 2, self.any(3, 4, 5)),
            "task_name": self.mostly(task_name, task_name, task_name, "other"),
            "scheduled_time": scheduled_time,
            "started_at": self.mostly(started_at, None),
            "completed_at": self.mostly(
                self.near(started_at, timedelta(minutes=5), 1), None
            ),
            "run_state": self.any(*RUN_STATES),
            "rows_inserted": self.any(None, 0, 3, 40),
            "rows_updated": self.any(None, 0, 1),
            "error_message": self.any(None, "busy", f"error {row_index}"),
        }

    def query_log(self) -> list[dict]:
        rows = []
        for session_id in range(1, 14):
            for turn in self.random.sample(range(-3, 90), 45 if session_id == 1 else 6):
                country = self.any(*COUNTRIES, "TZ")
                logged_at = datetime(2024, 2, 15)
                for attempt in self.any([1], [1], [1, 2], [1, 2], [2]):
                    logged_at = self.near(logged_at, timedelta(minutes=5), 2)
                    statement = self.any(*SQL_TEMPLATES).format(table=f"{country}_DATA")
                    rows.append(
                        {
                            "session_id": session_id,
                            "turn": turn,
                            "attempt": attempt,
                            "logged_at": logged_at,
                            "country": country,
                            "question": self.any(*QUESTION_VARIANTS),
                            "sql_text": self.mostly(statement, None),
                            "ok": self.any(True, True, False),
                            "error_message": self.any(None, "bad {column} %s"),
                            "elapsed_ms": self.any(None, 3, 40),
                            "result_rows": self.any(
                                None,
                                [],
                                [None],
                                ["a", None, "a"],
                                list("abcde"),
                                list("abcdef"),
                            ),
                        }
                    )
        return rows

    def questions(self) -> list[dict]:
        return [
            {
                "session_id": session_id,
                "turn": turn,
                "asked_at": self.near(datetime(2024, 2, 15), timedelta(minutes=5), 3),
                "country_input": self.any(
                    "KE",
                    " ke\n",
                    "ke",
                    "\tUg",
                    self.any("zm", "ZZ", "K E", "ké", "KEN", "", None),
                ),
                "question": self.any(*QUESTION_VARIANTS),
            }
            for session_id in range(1, 15)
            for turn in self.random.sample(
                range(100, 150), 30 if session_id == 1 else 4
            )
        ]

    def replies(self, question: dict) -> list[dict]:
        table = f"{(question['country_input'] or '').strip().upper()}_DATA"
        replies = []
        for attempt in self.mostly([1, 2], [1], [2], []):
            statement = self.any(*SQL_TEMPLATES).format(table=table)
            reply = self.mostly(
                self.any(
                    statement,
                    f"Here:\n```sql\n{statement}\n```\n",
                    f"\r\n {statement} \t",
                ),
                f"I selected this: {statement}",
                "Nothing to select",
                "select;",
                "sel```ect 1",
                "",
                None,
            )
            replies.append(
                {
                    "session_id": question["session_id"],
                    "turn": question["turn"],
                    "attempt": attempt,
                    "reply": reply,
                    "call_error": "timed out" if reply is None else None,
                }
            )
        return replies
