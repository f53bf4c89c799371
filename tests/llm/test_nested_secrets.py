"""Secrets in nested compression, archives and very long words. All credentials are made up."""

from __future__ import annotations

import base64
import gzip
import io
import random
import re
import tarfile
import time
import zlib

import pytest

from classlake.llm import secret_layers
from classlake.llm.secret_layers import hidden_secrets, inflated, plain_secrets

SECRET = "password=hunter2hunter2"


def archive(content: bytes, name: str = "notes.txt") -> bytes:
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w:gz") as tar:
        info = tarfile.TarInfo(name)
        info.size = len(content)
        tar.addfile(info, io.BytesIO(content))
    return out.getvalue()


def noise(n: int) -> bytes:
    """Text that compresses badly, so that inner layers span several parts."""
    return random.Random(1).randbytes(n).hex().upper().replace("A", " ").encode()


LAYERS = {
    "gzip in gzip": gzip.compress(gzip.compress(SECRET.encode())),
    "three kinds": zlib.compress(gzip.compress(zlib.compress(SECRET.encode()))),
    "archive": archive(f"кириллица {SECRET} \n".encode()),
    "packed file in an archive": archive(gzip.compress(f"a long enough line with {SECRET} in it".encode()), "a.gz"),
    "large layers": gzip.compress(gzip.compress(noise(1_600_000) + SECRET.encode(), 1), 1)}


@pytest.mark.parametrize("name", LAYERS)
def test_nested_compression_is_unwrapped(name):
    text = f"see {base64.b64encode(LAYERS[name]).decode()} here"
    assert "assign" in {found.kind for found in hidden_secrets(text)}


def test_layers_that_hold_themselves_end(monkeypatch):
    monkeypatch.setattr(secret_layers, "unpacked", lambda parts: iter([b"".join(parts)]))
    assert isinstance(list(inflated(gzip.compress(b"x" * 50))), list)


def test_words_of_a_million_characters():
    start = time.process_time()
    for glue in ("\\", "%", "%zz\\u12"):
        text = glue + "q" * 1_000_000 + " " + SECRET
        assert not hidden_secrets(text) and plain_secrets(text)
    assert time.process_time() - start < 20


def test_words_with_escapes_are_found_whole():
    """Same words as plain patterns that take quadratic time."""
    rng = random.Random(6)
    slow = {secret_layers.PERCENT: re.compile(r"[!-~]*%[0-9A-Fa-f]{2}[!-~]*"),
            secret_layers.ESCAPES: re.compile(r"(?:[!-~]*?\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}))+[!-~]*")}
    for _ in range(20_000):
        text = "".join(rng.choice(["%", "4", "a", "\\", "u", "x", " ", "é", "00", "u00e9"]) for _ in range(rng.randint(1, 25)))
        for fast, plain in slow.items():
            assert [m.span() for m in fast.finditer(text)] == [m.span() for m in plain.finditer(text)]
