"""Downloads into the audio store: bytes unchanged, nothing half written, failures retried.

Hosts and audio are made up for the tests.
"""

from __future__ import annotations

import hashlib
import io
import os
from email.message import Message

import pytest
from podsift.plans import jobs
from podsift.tables import SCHEMAS

AUDIO = bytes(range(256)) * 9000  # not UTF-8, and longer than two blocks


def response(body: bytes, content_type: str):
    headers = Message()
    headers["Content-Type"] = content_type
    answer = io.BytesIO(body)
    answer.headers, answer.status = headers, 200
    return answer


def hosts():
    def fetch(url):
        if url == "silent":
            return None, None, "no answer"
        if url == "breaks":
            return 200, (1 / 0 for _ in range(2)), None
        return (404, b"gone", None) if url == "gone" else (200, url.encode() * 3, None)

    return fetch


def test_a_second_run_downloads_only_failures(spark, tmp_path):
    urls = {"a": "gone", "b": "silent", "c": "breaks", "d": "", "e": "fine é", "f": None, "g": "stored"}
    episodes = spark.createDataFrame([(i, "feed", u) for i, u in urls.items()], "id string, feed string, audiourl string")
    objects = spark.createDataFrame([("file:/srv/episode-audio/g", None, 5)], SCHEMAS["stored_objects"])
    ws = jobs.Workspace(spark, str(tmp_path))
    log = ws.read(ws.downloads, SCHEMAS["downloads"])
    content = ("fine é" * 3).encode()
    rows = {tuple(r) for r in jobs.fill_store(spark, episodes, objects, ws, log, hosts).collect()}
    done = ("e", True, len(content), hashlib.sha256(content).hexdigest())
    assert rows == {done, *((i, False, None, None) for i in "abcd")}
    assert os.listdir(ws.store) == ["e"]
    again = jobs.fill_store(spark, episodes, objects, ws, log, hosts).collect()
    assert {r.id for r in again} == set("abcd") and ws.read(ws.downloads, SCHEMAS["downloads"]).count() == 9
