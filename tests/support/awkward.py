"""Small edge-case tables. All text is synthetic, including the malformed markup and invalid bytes.

The data is skewed so that one stock has about half of the rows, and IDs are not in date order.
"""

import random
from datetime import date, datetime, timedelta

STOCKS = ["000001", "000001", "000001", "000002", "1", "000003 "]
WORDS = "大涨 涨 涨停 停 大 跌 大跌 看好 看 好 Buy buy ， 😀 é e\u0301 新股".split()
SPACES = [" ", " ", " ", " ", "  ", "\t", "\u3000", "\xa0", " \u2028", "\x1f"]
FIRST_DAY = date(2024, 2, 25)

EDGE_CASE_TIMES = [
    None,
    "",
    "NA",
    "2024-",
    "2024-02-30 10:00",
    "2023-02-29 10:00",
    "2024-02-29 24:00",
    "2024-02-29 10:00:60",
    "2024-2-29 10:00",
    "2024-02-29T10:00",
    "2024-02-29 10:00\n",
    " 2024-02-29 10:00",
    "2024-02-29 10:00:00.5",
    "２０２４-02-29 10:00",
    "0000-01-01 00:00",
    "2024-02-29 23:59:59",
    "2024-03-10 02:30",
    "2024-12-31 08:00",
]


def make_entry_html(
    stock="000001",
    post="7",
    title="涨,涨",
    author_url="//u/1",
    author_name="甲",
    time="03-01 10:55",
) -> str:
    """Return the HTML for a well-formed entry."""
    return (
        '<div class="articleh normal_post"><span>1</span><span>2</span>'
        f'<span><a href="/news,{stock},{post}.html" title="{title}">x</a></span>'
        f'<span><a href="{author_url}"><font>{author_name}</font></a></span><span>{time}</span></div>'
    )


ENTRY_MUTATIONS = [
    ("articleh normal_post", "odd\tarticleh"),
    ("articleh normal_post", "articleh_promo"),
    ("articleh normal_post", "ARTICLEH"),
    ('class="articleh normal_post"', "CLASS=articleh"),
    ("<span>1</span>", ""),
    ("<span>1</span>", "<span><span>1</span></span>"),
    ("<span>1</span><span>2</span>", "<span><div><span>2</span></div></span>"),
    ("<span>1</span>", "<!-- <span>0</span> --><SPAN>1</SpAn >"),
    ("<span>1</span>", "<script>'<span>'</script><span>1<br></span></i>"),
    ("<span>1</span>", "<span>1"),
    ('<a href="/news', '<a name="/news'),
    ('<a href="/news', '<a id="ad">ad</a><a href="/news'),
    ('<a href="/news', '<A data-x="a>b" HREF = "/news'),
    ('href="/news', 'href="//ads.example/news'),
    (".html", ",d.html"),
    (" title=", " alt="),
    ("<font>", "<font><b>V&amp;amp;</b> "),
    ("<font>", "<i>"),
    ("</font></a>", ""),
    ("</span></div>", " </span></div>"),
    ("</div>", ""),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    return {
        "watchlist": [("000001",), ("000001",), ("000002",), ("000003",), ("999999",)],
        "board_pages": _add_random_ids(rng, (_random_page(rng) for _ in range(60))),
        "post_lines": _add_random_ids(
            rng, (_random_post_line(rng) for _ in range(150))
        ),
        "posts": _add_random_ids(rng, (_random_post(rng) for _ in range(500))),
        "scored_posts": _add_random_ids(
            rng, (_random_scored_post(rng) for _ in range(400))
        ),
        "corpus": _add_random_ids(rng, (_random_labelled_text(rng) for _ in range(70))),
        "saved_model": [
            ("", 1.0, -0.05),
            *((word, rng.uniform(1, 5), rng.uniform(-1, 1)) for word in WORDS[:-2]),
        ],
        "quote_files": [
            ("000001", _random_quote_file(rng, "\r\n")),
            ("000002", _random_quote_file(rng, "\n")),
            ("1", b""),
        ],
        "quotes": _random_quotes(rng),
        "sentence_lines": _add_random_ids(
            rng, (_random_sentence_line(rng) for _ in range(160))
        ),
        "saved_vocab": _make_saved_vocabularies(),
        "embedding_lines": _add_random_ids(
            rng, ((line,) for line in _random_embedding_lines(rng))
        ),
    }


def _add_random_ids(rng: random.Random, rows) -> list[tuple]:
    rows = list(rows)
    return [
        (base_id * 10**10, *row)
        for base_id, row in zip(rng.sample(range(-100, 2000), len(rows)), rows)
    ]


def _maybe_edge_case(rng: random.Random, default, edge_cases: list):
    return default if rng.random() < 0.8 else rng.choice(edge_cases)


def _random_date(rng: random.Random) -> date:
    return FIRST_DAY + timedelta(rng.randrange(24))


def _random_time(rng: random.Random, day: date) -> datetime:
    return datetime(
        day.year, day.month, day.day, rng.choice([0, 2, 23]), rng.choice([0, 30])
    )


def _random_title(rng: random.Random) -> str:
    return "".join(
        word + rng.choice(SPACES)
        for word in rng.choices(WORDS, k=rng.choice([1, 2, 3, 5, 8]))
    )


def _random_stored_title(rng: random.Random) -> str | None:
    return _maybe_edge_case(
        rng,
        _random_title(rng),
        [None, "", "NA", "Na", " ", '"涨, 跌', "新股", "ア", "涨 跌 " * 400],
    )


def _random_sentence(rng: random.Random) -> str:
    return "".join(
        rng.choices([*WORDS, "龘", "㐀", "\u3000", "\t", "\x1c"], k=rng.randint(1, 6))
    )


def _random_post_id(rng: random.Random, n_ids: int) -> str | None:
    return _maybe_edge_case(
        rng, str(rng.randrange(n_ids)), [None, "", "nan", "007", "7", " 7"]
    )


def _random_page(rng: random.Random) -> tuple:
    stock, day = rng.choice(STOCKS), _random_date(rng)
    entries = []
    for _ in range(rng.randint(1, 9)):
        entry_html = make_entry_html(
            _maybe_edge_case(rng, stock, STOCKS),
            _maybe_edge_case(rng, rng.randrange(60), ["", "NA", "7"]),
            _maybe_edge_case(
                rng,
                _random_sentence(rng),
                ["", " ", "null", "a,b &lt;&quot;涨&#x1F600;", "<!--涨", "涨\n跌\\"],
            ),
            rng.choice(["//u/1", "//u/1", "//u/2", "//U/2", ""]),
            rng.choice(["甲", "乙", "", " 甲"]),
            _maybe_edge_case(
                rng,
                f"{_random_time(rng, day):%m-%d %H:%M}",
                ["", "10:55", "02-30 10:00", "12-31 23:59:59"],
            ),
        )
        entries.append(
            entry_html.replace(*rng.choice(ENTRY_MUTATIONS))
            if rng.random() < 0.3
            else entry_html
        )
    html = "<html><body><div id='list'>" + "\n".join(entries) + "</div></body></html>"
    return (
        stock,
        _random_time(rng, day),
        _maybe_edge_case(
            rng, html, [None, "", "<h1>429</h1>", html[: html.rindex("</span>")]]
        ),
    )


def _random_post_line(rng: random.Random) -> tuple:
    line = f"{_random_post_id(rng, 12) or ''},{rng.choice(['2024-03-01 10:00', 'NULL', ''])},{_random_title(rng)}"
    edge_cases = [
        "",
        "id,created_time,title",
        "40",
        "41,t",
        "42,t,a,b",
        "43,t,a,",
        '44,"t," a',
        "#45,t,\\",
        ",,",
        " ",
    ]
    return (
        rng.choice(STOCKS),
        FIRST_DAY + timedelta(rng.randrange(2)),
        _maybe_edge_case(rng, line, edge_cases),
    )


def _random_post(rng: random.Random) -> tuple:
    day = _random_date(rng)
    created_time = f"{_random_time(rng, day - timedelta(rng.choice([0, 0, 0, 1, 1, 2, -1]))):%Y-%m-%d %H:%M}"
    return (
        rng.choice(STOCKS),
        day,
        _random_post_id(rng, 90),
        _maybe_edge_case(rng, created_time, EDGE_CASE_TIMES),
        _random_stored_title(rng),
    )


def _random_scored_post(rng: random.Random) -> tuple:
    created_time = _maybe_edge_case(
        rng,
        _random_time(rng, _random_date(rng)),
        [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 12, 31)],
    )
    polarity = _maybe_edge_case(rng, rng.randrange(2), [None, -1, 2])
    return (
        rng.choice(STOCKS),
        _random_post_id(rng, 400),
        created_time,
        _random_stored_title(rng),
        polarity,
    )


def _random_labelled_text(rng: random.Random) -> tuple:
    text = _maybe_edge_case(
        rng, _random_title(rng), ["", " \t", "涨 涨 涨", "\u3000涨\xa0 看\t好"]
    )
    return int("涨" in text or rng.random() < 0.2), text


def _random_quote_file(rng: random.Random, line_ending: str) -> bytes:
    lines = [
        "日期,股票代码,名称,收盘价,最高价,最低价,开盘价,前收盘,涨跌额,涨跌幅,成交量,成交金额"
    ]
    for _ in range(50):
        edge_case_numbers = [
            "",
            "None",
            "0.0",
            "-1.5e-2",
            "+.5",
            "NaN",
            "Infinity",
            " 1",
            "1d",
            "0x10",
            "12",
        ]
        numbers = [
            _maybe_edge_case(rng, f"{rng.uniform(5, 9):.2f}", edge_case_numbers)
            for _ in range(_maybe_edge_case(rng, 9, [8, 10]))
        ]
        numbers[7] = _maybe_edge_case(
            rng, str(rng.randrange(10**12)), ["", "1.0", "+5", "0"]
        )
        day = _maybe_edge_case(
            rng, str(_random_date(rng)), ["2024-02-30", "2024-3-1", ""]
        )
        lines.append(
            ",".join(
                [day, "'000001", rng.choice(["平安", '誠"实', "", " 甲?"]), *numbers]
            )
        )
    return (
        line_ending.join([*lines, "", "cut off"]).encode("gbk").replace(b"?", b"\x81")
    )


def _random_quotes(rng: random.Random) -> list[tuple]:
    rows = []
    for stock in ("000001", "000002", "1", "999999"):
        for offset in rng.sample(range(-3, 22), 21):
            prices = [
                round(rng.uniform(5, 9), 2) if stock != "1" else 5.0 for _ in range(4)
            ]
            prices = [
                _maybe_edge_case(rng, price, [None, float("nan"), 0.0, float("inf")])
                for price in prices
            ]
            rows += [
                (
                    stock,
                    FIRST_DAY + timedelta(offset),
                    *prices,
                    _maybe_edge_case(rng, 100 + offset, [None, 0]),
                )
            ]
    return rows + rows[::4]


def _random_sentence_line(rng: random.Random) -> tuple:
    sentence = _random_sentence(rng)
    edge_cases = [
        "",
        " ",
        " 1",
        sentence,
        f"{sentence} ",
        f"{sentence}  1",
        f'"{sentence} O',
        "\\n\\\r\n\ufeff 2",
        "涨 <PAD>",
    ]
    edge_cases += ["大涨" * 150 + " 1", "看好，" * 120 + "末 0"]
    return rng.choice(["train", "train", "dev", "test"]), _maybe_edge_case(
        rng, f"{sentence} {int('涨' in sentence)}", edge_cases
    )


def _make_saved_vocabularies() -> list[tuple]:
    tokens = {
        "<PAD>": 9,
        "<UNK>": 0,
        "涨": 2**40,
        "跌": 3,
        "大": 17,
        '"': 5,
        "\t": 6,
        "😀": 7,
        "B": 1,
        "看好": 8,
    }
    labels = {"<PAD>": 4, "1": 0, "0": 7, "O": 2}
    return [(*item, "token2id") for item in tokens.items()] + [
        (*item, "label2id") for item in labels.items()
    ]


def _random_embedding_lines(rng: random.Random) -> list[str]:
    def make_line(
        token: str, dim: int = 200, last_value: str = "1e-3", sep: str = " "
    ) -> str:
        return sep.join(
            [token, *(f"{rng.uniform(-1, 1):.3f}" for _ in range(dim - 1)), last_value]
        )

    valid = [
        make_line("涨"),
        make_line("涨"),
        make_line("涨", sep="\t"),
        make_line("看好") + " \u3000",
    ]
    valid += [make_line(" 新股"), make_line("😀", last_value="+5.")]
    invalid = [
        "9 200",
        "",
        " \t",
        "大",
        make_line("涨", 199),
        make_line("跌", 201),
        make_line("\u3000"),
    ]
    return (
        valid
        + invalid
        + [
            make_line("跌", last_value=invalid_value)
            for invalid_value in ("nan", "1e", "0.5x", "1,5", "--1", "1f")
        ]
    )
