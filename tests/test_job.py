"""The file-based batch job, on small made-up delimited files."""

import os

import pytest

from tidymail.plans.job import JobError, main, run_job


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def read_dir_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(("part-", "part")) and not name.endswith(".crc"):
            with open(os.path.join(folder, name)) as fh:
                lines += fh.read().splitlines()
    return lines


def visible(folder):
    return [n for n in os.listdir(folder) if not n.startswith(".")]


# Made-up records: ids, names and addresses are invented for the tests.
INLINE = ("id,name,line1,line2,zip\n"
          "1,ACME,ACME CORP 123 MAIN ST,,00501\n"
          '2,"Joe, Inc",PO BOX 77,ACME 250 W ELM RD,12345\n'
          "3,Null Co,NULL,428 COOPS COURT,NULL\n"
          "\n"
          "4,Short,SUITE 200\n"
          "5,Long,1 A ST,,1,extra\n")


@pytest.mark.parametrize("sep", [",", "|", "\t"])
def test_inline_header_round_trip(spark, tmp_path, sep):
    text = INLINE if sep == "," else INLINE.replace('"Joe, Inc"', "Joe Inc").replace(",", sep)
    write(str(tmp_path / "in" / "a.csv"), text)
    out = str(tmp_path / "out")
    rows = run_job(spark, str(tmp_path / "in"), "unused", "LINE1", "Line2", sep, ",", True, out)
    got = {r.id: r for r in rows.collect()}
    assert set(got) == {"1", "2", "3", "4", "5"}
    assert got["1"].zip == "00501" and got["1"].addrLine1 == "123 MAIN ST"
    assert got["2"].addrLine1 == "ACME 250 W ELM RD" and got["2"].addrLine2 == "PO BOX 77"
    assert got["3"].zip == "NULL" and got["3"].addrLine1 == "428 COOPS COURT"
    assert got["4"]["Line2"] is None and got["4"].zip is None
    assert got["5"].zip == "1"
    assert visible(str(tmp_path / "out" / "Header")) and len(read_dir_lines(out + "/Header")) == 1
    header = read_dir_lines(out + "/Header")[0]
    assert header == sep.join(["id", "name", "LINE1", "Line2", "zip", "ArbAddress", "addrLine1", "addrLine2"])
    data = read_dir_lines(out + "/Data")
    assert len(data) == 5 and not any(line.startswith("id") for line in data)


def test_sidecar_header_binds_by_position(spark, tmp_path):
    write(str(tmp_path / "h.csv"), "id,name,line1,line2,zip\n")
    write(str(tmp_path / "in" / "a.txt"), "1|ACME|ACME PO BOX 77|DEPT 9 250 ELM RD|00501\n7|X|123 MAIN ST\n")
    out = str(tmp_path / "out")
    rows = {r.id: r for r in run_job(spark, str(tmp_path / "in"), str(tmp_path / "h.csv"), "line1", "line2",
                                     "|", ",", False, out).collect()}
    assert rows["1"].addrLine1 == "250 ELM RD" and rows["1"].addrLine2 == "PO BOX 77"
    assert rows["7"].zip is None
    assert read_dir_lines(out + "/Header") == ["id|name|line1|line2|zip|ArbAddress|addrLine1|addrLine2"]


def test_missing_column_touches_nothing(spark, tmp_path):
    write(str(tmp_path / "in" / "a.csv"), INLINE)
    write(str(tmp_path / "out" / "keep.txt"), "x")
    with pytest.raises(JobError):
        run_job(spark, str(tmp_path / "in"), "x", "line1", "address2", ",", ",", True, str(tmp_path / "out"))
    assert visible(str(tmp_path / "out")) == ["keep.txt"]


def test_result_column_clash_and_addr1_passthrough(spark, tmp_path):
    write(str(tmp_path / "in" / "a.csv"), "Addr1,line1,line2\n9,1 A ST,\n")
    rows = run_job(spark, str(tmp_path / "in"), "x", "line1", "line2", ",", ",", True,
                   str(tmp_path / "out")).collect()
    assert rows[0].Addr1 == "9" and rows[0].addrLine1 == "1 A ST"
    write(str(tmp_path / "in2" / "a.csv"), "line1,line2,ArbAddress\n1 A ST,,x\n")
    with pytest.raises(JobError):
        run_job(spark, str(tmp_path / "in2"), "x", "line1", "line2", ",", ",", True, str(tmp_path / "out2"))


def test_rerun_replaces_only_data_and_header(spark, tmp_path):
    write(str(tmp_path / "in" / "a.csv"), INLINE)
    out = str(tmp_path / "out")
    write(out + "/notes.txt", "keep me")
    for _ in range(2):
        run_job(spark, str(tmp_path / "in"), "x", "line1", "line2", ",", ",", True, out)
    assert sorted(visible(out)) == ["Data", "Header", "notes.txt"]
    assert len(read_dir_lines(out + "/Data")) == 5
    assert open(out + "/notes.txt").read() == "keep me"


def test_overlapping_output_rejected(spark, tmp_path):
    write(str(tmp_path / "in" / "a.csv"), INLINE)
    with pytest.raises(JobError):
        run_job(spark, str(tmp_path / "in"), "x", "line1", "line2", ",", ",", True, str(tmp_path / "in" / "out"))
    assert visible(str(tmp_path / "in")) == ["a.csv"]


@pytest.mark.parametrize("count", [7, 9])
def test_wrong_argument_count(count):
    assert main(["a"] * count) == 1


def test_main_runs_with_eight_arguments(spark, tmp_path):
    write(str(tmp_path / "in" / "a.csv"), INLINE)
    out = str(tmp_path / "out")
    assert main([str(tmp_path / "in"), "x", "line1", "line2", ",", ",", "true", out], spark) == 0
    assert len(read_dir_lines(out + "/Data")) == 5
    assert main([str(tmp_path / "in"), "x", "line1", "nope", ",", ",", "true", out], spark) == 2
    assert main([str(tmp_path / "in"), "x", "line1", "line2", ",", ",", "maybe", out], spark) == 2
