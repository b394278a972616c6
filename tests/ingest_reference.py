"""Plain-Python statement of the archive import rules, used to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import zlib

import pyarrow.parquet as pq

_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def load(data_dir: str, name: str):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def folder_date(path: str):
    parent = path.rsplit("/", 2)[-2] if path.count("/") >= 1 else ""
    if not _DATE.match(parent):
        return None
    try:
        return dt.date.fromisoformat(parent)
    except ValueError:
        return None


def qualifies(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return folder_date(path) is not None and (name.endswith(".log") or name.endswith(".log.gz"))


def log_type(path: str) -> str:
    return path.rsplit("/", 1)[-1].split(".", 1)[0].replace("-", "_")


def decode(path: str, content: bytes):
    """(reason, lines) with reason None for a readable file."""
    if len(content) == 0:
        return "empty", None
    data = content
    if path.endswith(".gz"):
        try:
            data = gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return "bad_gzip", None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
    if not any(line.startswith("#fields") for line in lines):
        return "no_header", None
    return None, lines


def header_and_rows(lines):
    i = next(k for k, line in enumerate(lines) if line.startswith("#fields"))
    cols = [c.replace(".", "_") for c in lines[i].split("\t")[1:]]
    rows = []
    for line in lines[i + 1:]:
        if line == "" or line.startswith("#"):
            continue
        f = line.split("\t")
        f = (f + [""] * len(cols))[: len(cols)]
        rows.append(f)
    return cols, rows


def current_ledger(ledger):
    best = {}
    for r in ledger:
        k = r["filepath"]
        if k not in best or (r["processed_at"], r["run_id"]) > (best[k]["processed_at"], best[k]["run_id"]):
            best[k] = r
    return best


def import_report(archive, ledger, days=None, folder=None):
    cur = current_ledger(ledger)
    files = [f for f in archive if qualifies(f["path"])]
    if folder is not None:
        files = [f for f in files if f["path"].rsplit("/", 1)[0] == folder.rstrip("/")]
    elif days:
        roots = {}
        for f in archive:
            if folder_date(f["path"]) is not None:
                root = f["path"].rsplit("/", 2)[0]
                roots.setdefault(root, set()).add(folder_date(f["path"]))
        keep = {(r, d) for r, ds in roots.items() for d in sorted(ds, reverse=True)[:days]}
        files = [f for f in files if (f["path"].rsplit("/", 2)[0], folder_date(f["path"])) in keep]
    out = {}
    for f in files:
        p = f["path"]
        h = hashlib.md5(f["content"]).hexdigest()
        if p in cur and cur[p]["file_hash"] == h:
            out[p] = (log_type(p), folder_date(p), "unchanged", None)
            continue
        reason, lines = decode(p, f["content"])
        if reason:
            out[p] = (log_type(p), folder_date(p), "failed", None)
        else:
            out[p] = (log_type(p), folder_date(p), "imported", len(header_and_rows(lines)[1]))
    return out
