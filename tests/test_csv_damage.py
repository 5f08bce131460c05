"""Tests that every record of a malformed CSV export is loaded, quarantined or in a reported file. All files are synthetic."""

import gzip

import pytest

from ordermill import Marketplace
from ordermill.plans.exploration.figures import InvalidReviewScores, check_raw_scores
from ordermill.plans.exploration.report import publish_report
from ordermill.sources.csv_folder import ingest_csv_folder

HEADER = "seller_id,seller_city,seller_state\n"
VALID_RECORDS = "".join(f"s{i},town,SP\n" for i in range(1000))


@pytest.fixture
def ingest(spark, folder, tmp_path):
    def ingest_files(files):
        for name, content in files.items():
            (tmp_path / "csv" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "csv" / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        version = ingest_csv_folder(folder / "csv", folder / "tables")
        (report,) = version.read_json("report.json")
        return Marketplace(spark, version.path), report, version

    return ingest_files


@pytest.mark.parametrize(
    "broken", [['x,"town,SP'], ['x,town,"SP'], ['x,town,"SP', 'y,"town,RJ']]
)
def test_unclosed_quote_quarantines_only_the_malformed_record(ingest, caplog, broken):
    csv_text = f'{HEADER}first,"a, b",RJ\n' + "".join(
        f"{record}\n{VALID_RECORDS}" for record in broken
    )
    market, report, version = ingest({"sellers.csv": csv_text})
    assert (report["loaded"], len(report["damaged_files"])) == (
        1 + 1000 * len(broken),
        1,
    )
    assert {row.seller_city for row in market.table("sellers").collect()} == {
        "a, b",
        "town",
    }
    assert (
        sorted(
            row.record
            for row in (version / "quarantine").read_table("sellers").collect()
        )
        == broken
    )
    assert "a quote never closes" in caplog.text


def test_preserves_quoted_newlines_and_unescaped_quotes_in_any_table(ingest):
    market, report, _ = ingest(
        {
            "sellers.csv": f'{HEADER}a,"two\n""lines""\n",SP\nb,5" disk,"\nRJ"\nc,6" disk,RJ\n'
        }
    )
    expected = [
        ("a", 'two\n"lines"\n', "SP"),
        ("b", '5" disk', "\nRJ"),
        ("c", '6" disk', "RJ"),
    ]
    assert (
        sorted(
            map(tuple, market.table("sellers").drop("seller_zip_code_prefix").collect())
        )
        == expected
    )
    assert not report["damaged_files"]


def test_uses_per_file_headers_and_skips_corrupt_files_entirely(ingest):
    archive = gzip.compress((HEADER + VALID_RECORDS * 50).encode())
    market, report, _ = ingest(
        {
            "sellers/a [1].csv": f"{HEADER}s1,Rio,RJ\n",
            "sellers/b.csv": "seller_state,seller_id\nSP,s2\n",
            "sellers/no archive.csv.gz": "not gzip",
            "sellers/cut.csv.gz": archive[: len(archive) // 2],
            "sellers/headless.csv": f"s3,Rio,RJ\n{HEADER}",
        }
    )
    assert sorted(market.table("sellers").collect()) == [
        ("s1", None, "Rio", "RJ"),
        ("s2", None, None, "SP"),
    ]
    skipped_files = {path.rpartition("/")[2] for path in report["skipped_files"]}
    assert skipped_files == {"no archive.csv.gz", "cut.csv.gz", "headless.csv"}


def test_large_file_is_split_across_tasks(spark, ingest):
    records = "".join(f'o{i},1,"9.90"\n' for i in range(20_000))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        market, report, _ = ingest(
            {"order_items.csv": f"order_id,order_item_id,price\n{records}"}
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (report["loaded"], report["quarantined"]) == (20_000, 0)
    assert len(market.table("order_items").inputFiles()) >= 3


def test_invalid_raw_scores_are_flagged_and_fail_strict_report(spark, ingest, folder):
    valid = ["4", "4.0"]
    invalid = ["4.5", "6", "4 stars", "4." + "0" * 40 + "1"]
    records = "".join(
        f'r,o,{score},"two\nlines"\n' for score in [*valid, *invalid, "4.5", ""]
    )
    header = "review_id,order_id,review_score,review_comment_title\n"
    market, report, _ = ingest({"order_reviews.csv": header + records})
    actual = {
        text: (n, is_valid) for text, n, is_valid in check_raw_scores(market).collect()
    }
    assert actual == {
        text: (1 + (text == "4.5"), text in valid) for text in valid + invalid
    }
    assert [row.review_score for row in market.table("order_reviews").collect()] == [
        4,
        4,
        6,
        None,
    ]
    assert report["quarantined"] == 4
    with pytest.raises(InvalidReviewScores, match=r"found 4\.5 \(2 rows\)") as exc_info:
        publish_report(market, folder / "report", strict=True)
    assert {
        row.score_text for row in spark.read.parquet(exc_info.value.table).collect()
    } == set(invalid)
