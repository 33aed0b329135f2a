"""Text file sources return the same lines as the equivalent table sources."""

import pytest

from linkcast.file_kinds import CAPACITIES, FORECASTS, HISTORIES
from linkcast.sources.saved import read_saved_lines
from tests.support import assert_same_rows, column_values, write_lines


@pytest.fixture
def export_folder(odd, tmp_path):
    for (name,), rows in odd.groups(
        "FROM export_lines", ["file_name"], ["line_no"]
    ).items():
        write_lines(tmp_path / "100% a+b" / name, column_values(rows, "line"))
    return tmp_path / "100% a+b"


@pytest.mark.parametrize(
    "kind", [HISTORIES, FORECASTS, CAPACITIES], ids=lambda kind: kind.name
)
def test_saved_files_are_discovered_recursively(spark, odd, tmp_path, kind):
    # A name with a trailing slash is valid in a table, but not as a folder name on disk.
    expected_df = read_saved_lines(spark, odd.dir, kind).where("folder NOT LIKE '%/'")
    for folder, rows in expected_df.toPandas().sort_values("line_no").groupby("folder"):
        write_lines(tmp_path / folder / kind.subfolder / "part-00000", rows.line[:100])
        write_lines(tmp_path / folder / kind.subfolder / "part-00001", rows.line[100:])
        write_lines(tmp_path / folder / kind.subfolder / "_SUCCESS", [])
        write_lines(tmp_path / folder / "_other" / "part-00000", ["1/1/2024,1"])
    assert_same_rows(
        read_saved_lines(spark, str(tmp_path), kind), expected_df.toArrow()
    )


def test_reads_single_link_folder_as_source_root(spark, tmp_path):
    write_lines(tmp_path / "_actual/part-00000", ["1/1/2024,5"])
    assert read_saved_lines(spark, str(tmp_path), HISTORIES).collect() == [
        ("", 1, "1/1/2024,5")
    ]


def test_raises_only_when_all_file_kinds_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_saved_lines(spark, str(tmp_path), FORECASTS)
    write_lines(tmp_path / "link/_actual/part-00000", ["1/1/2024,5"])
    assert read_saved_lines(spark, str(tmp_path), FORECASTS).isEmpty()
