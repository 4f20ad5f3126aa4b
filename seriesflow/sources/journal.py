"""Answers of an API, kept one file each, so that a repeated task need not ask again."""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid

from pyarrow import fs


class AnswerJournal:
    """Answers by key in a folder that all executors can write to (a path or URI that Arrow opens)."""

    def __init__(self, folder: str):
        self.files, self.root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/*", "/", folder)))
        self.files.create_dir(self.root, recursive=True)

    def get(self, key: str) -> tuple[int, str, dt.datetime] | None:
        """Status, body and time of the answer to ``key``, or None if there was none yet."""
        try:
            with self.files.open_input_stream(f"{self.root}/{key}.json") as file:
                answer = json.loads(file.read())
        except FileNotFoundError:
            return None
        return answer["status"], answer["body"], dt.datetime.fromisoformat(answer["fetched_at"])

    def put(self, key: str, status: int, body: str, fetched_at: dt.datetime) -> None:
        """Keep an answer. It gets its name when it is complete, so none is read in part."""
        part = f"{self.root}/{key}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as file:
            file.write(json.dumps({"status": status, "body": body, "fetched_at": fetched_at.isoformat()}).encode())
        self.files.move(part, f"{self.root}/{key}.json")
