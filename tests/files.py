"""Helpers for reading job output and injecting mid-job failures."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest

from loanlens.sources import storage
from loanlens.sources.stored import VersionedTable


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Return the lines of a committed output directory, reading part files in name order."""
    assert Path(output_dir, "_SUCCESS").exists()
    part_files = sorted(Path(output_dir).glob("part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).splitlines()


def read_published_lines(output: Path) -> dict[str, list[str]]:
    """Return the lines of each output in the latest manifest, as a non-Spark consumer would."""
    manifest = json.loads(
        max(output.glob("manifests/*.json")).read_text(encoding="utf-8")
    )
    return {
        name: read_output_lines(output / entry["folder"])
        for name, entry in manifest["outputs"].items()
    }


@contextmanager
def stopping_before_publishing():
    """Fail a job after it writes its release outputs but before it writes the manifest."""

    def raise_error(*_):
        raise RuntimeError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "create_text", raise_error)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


@contextmanager
def stopping_at(table_name: str, version: int):
    """Fail the commit of a table version, leaving its data files without a _SUCCESS marker."""
    original_commit = VersionedTable.commit

    def commit_or_fail(table, df, commit_version):
        committed = original_commit(table, df, commit_version)
        if table.path.endswith(table_name) and commit_version == version:
            Path(table.folder(commit_version), "_SUCCESS").unlink()
            raise RuntimeError("stopped for the test")
        return committed

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "commit", commit_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
