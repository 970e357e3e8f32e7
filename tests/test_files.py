"""Tests for the CSV and text file sources and the CLI entry point. All data is synthetic."""

import re
from datetime import date, datetime

import pytest

from tests.support.awkward import make_entry_html
from tests.support.datasets import table, collect_sorted_tuples
from tests.support.settings import session_settings
from tickertone.cli import main
from tickertone.schemas import INPUT_TABLE_SCHEMAS
from tickertone.sources.files import TextTableSource, read_embedding_lines

PRICE_FILE = (
    "日期,股票代码,名称,收盘价,最高价,最低价,开盘价,前收盘,涨跌额,涨跌幅,成交量,成交金额\r\n"
    "2024-03-01,'000001,平安,9.5,9.9,9.1,9.2,9.0,0.5,None,100,950\r\n"
)

FILES = {
    "stocks.csv": "id\n000001\n000002\n",
    "pages/000001/2024-03-10T023000.html": f"<html>\n{make_entry_html()}",
    "ID-000001/2024-02-29.csv": "id,created_time,title\n05,2024-02-29 09:00,大跌\n",
    "ID-000001/2024-03-01.csv": (
        'id,created_time,title\n07,2024-03-01 10:00,"看好 大涨\n07,2024-03-01 11:00,大跌\n\n'
        "08,2024-03-01 10:00,a,b\n09,2024-03-01 10:00,NA\n01,2024-02-28 10:00,大涨\n"
    ),
    "ID-00+3 /2024-03-01.csv": "id,created_time,title\n10,2024-03-01 10:00,大涨\n",
    "results/000001.csv": 'id,created_time,title,polarity\n01,2024-02-28 10:00:00,"a,""b""",0\n02,,,1.0\n',
    "results/000001-idx.csv": "not,a,result\n",
    "positive.txt": "大涨 看好\n\n大涨\n",
    "negative.txt": "大跌\n大跌 了\n",
    "000001.csv": PRICE_FILE.encode("gbk"),
    "id-000001.csv": PRICE_FILE,
    "id-000002.csv": "date,open,high,low,close,volume\n2024-03-01,1,4,0.5,,7\n2024-03-01,2,2,2,2,2\n",
    "train.csv": '大涨 1\n\n"大跌 0\n',
    "test.csv": "大涨了\n",
    "vocabs/token2id": '大\t1\r\n\t\t2\n"\t3\n\\\t4\n<PAD>\t0\n<UNK>\t5\n',
    "vocabs/label2id": "1\t1\n0\t2\n<PAD>\t0\n",
    "word.emb": "1 200\n大" + " 0.5" * 200 + "\n",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("text")
    for name, content in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "watchlist": [("000001",), ("000002",)],
        "board_pages": [
            (1, "000001", datetime(2024, 3, 10, 2, 30), f"<html>\n{make_entry_html()}")
        ],
        "posts": [
            (2, "00+3 ", date(2024, 3, 1), "10", "2024-03-01 10:00", "大涨"),
            (4, "000001", date(2024, 2, 29), "05", "2024-02-29 09:00", "大跌"),
            (6, "000001", date(2024, 3, 1), "07", "2024-03-01 10:00", '"看好 大涨'),
            (7, "000001", date(2024, 3, 1), "07", "2024-03-01 11:00", "大跌"),
            (10, "000001", date(2024, 3, 1), "09", "2024-03-01 10:00", None),
            (11, "000001", date(2024, 3, 1), "01", "2024-02-28 10:00", "大涨"),
        ],
        "scored_posts": [
            (1, "000001", "01", datetime(2024, 2, 28, 10), 'a,"b"', 0),
            (2, "000001", "02", None, None, 1),
        ],
        "corpus": [
            (1, 1, "大涨 看好"),
            (2, 1, ""),
            (3, 1, "大涨"),
            (4, 0, "大跌"),
            (5, 0, "大跌 了"),
        ],
        "quote_files": [("000001", PRICE_FILE.encode("gbk"))],
        "quotes": [
            (
                "000001",
                date(2024, 3, 1),
                9.2,
                9.9,
                9.1,
                9.5,
                100,
                "平安",
                9.0,
                0.5,
                None,
                950.0,
            ),
            (
                "000002",
                date(2024, 3, 1),
                1.0,
                4.0,
                0.5,
                None,
                7,
                None,
                None,
                None,
                None,
                None,
            ),
        ],
        "sentence_lines": [
            (1, "test", "大涨了"),
            (2, "train", "大涨 1"),
            (3, "train", ""),
            (4, "train", '"大跌 0'),
        ],
        "saved_vocab": [
            ("\t", 2, "token2id"),
            ('"', 3, "token2id"),
            ("0", 2, "label2id"),
            ("1", 1, "label2id"),
            ("<PAD>", 0, "label2id"),
            ("<PAD>", 0, "token2id"),
            ("<UNK>", 5, "token2id"),
            ("\\", 4, "token2id"),
            ("大", 1, "token2id"),
        ],
    }.items(),
)
def test_files_load_with_declared_schema(spark, folder, name, expected):
    df = TextTableSource(spark, folder)[name]
    assert ", ".join(map(" ".join, df.dtypes)).startswith(INPUT_TABLE_SCHEMAS[name])
    assert collect_sorted_tuples(df, "*") == expected


def test_reads_alphanumeric_stock_ids(spark, tmp_path):
    stock_ids = ["000001", "hk00700", "usAAPL"]
    (tmp_path / "results").mkdir()
    for stock_id in stock_ids:
        (tmp_path / f"{stock_id}.csv").write_bytes(PRICE_FILE.encode("gbk"))
        (tmp_path / "results" / f"{stock_id}.csv").write_bytes(
            b"id,created_time,title,polarity\r\n1,,t,1\r\n"
        )
    tables = TextTableSource(spark, str(tmp_path))
    assert collect_sorted_tuples(tables["scored_posts"], "stock_id", "polarity") == [
        (stock_id, 1) for stock_id in stock_ids
    ]
    assert collect_sorted_tuples(tables["quote_files"], "stock_id") == [
        (stock_id,) for stock_id in stock_ids
    ]


def test_date_filter_reads_only_matching_files(spark, folder):
    assert collect_sorted_tuples(
        TextTableSource(spark, folder, date(2024, 2, 29))["posts"], "post_id"
    ) == [("05",)]


def test_line_order_is_preserved_across_splits(spark, tmp_path):
    (tmp_path / "word.emb").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = collect_sorted_tuples(read_embedding_lines(spark, str(tmp_path)), "*")
    assert lines == [(line_no, str(line_no)) for line_no in range(1, 3001)]


def test_cli_ingests_trains_and_predicts(spark, awkward, tmp_path, capsys):
    (tmp_path / "settings").write_text(
        f"--data={awkward.folder}\n--output={tmp_path}/output\n"
    )
    common_args = [f"@{tmp_path}/settings"]
    for command_args in (
        ["ingest"],
        ["clean"],
        ["Train"],
        ["analyze", "--day", "2024-03-01", "--token-unit", "char"],
    ):
        main([*command_args, *common_args])
    capsys.readouterr()
    main(["predict", "--sentence", "大涨涨停", *common_args])
    assert re.search(r"大涨涨停\|0\.\d+\|1\|", capsys.readouterr().out.replace(" ", ""))
