"""Sinks write what they claim and read back to the same rows."""

import glob
import os
import tempfile

from tests.conftest import data_root
from tidewater.sources.tables import read_table


def _base():
    return os.path.join(data_root(), "sf0.001")


def _fresh():
    return tempfile.mkdtemp(prefix="tidewater-sink-")


class FolderHash:
    """Stand-in hash client for the test: one file per field, last write wins."""

    def __init__(self, root):
        self.root = root

    def hset(self, name, field, value):
        d = os.path.join(self.root, name)
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, field.encode().hex()), "w") as f:
            f.write(value)


def test_console_output_is_labelled(spark, capsys):
    from tidewater.sinks.console import labelled, print_result
    d = read_table(spark, _base(), "readings").select("id", "count").limit(3)
    assert labelled(d, "low").columns == ["label", "id", "count"]
    assert print_result(d, "low") is None
    assert "low" in capsys.readouterr().out
