"""Naive Python reference implementations of logic that SQL cannot express. They share no logic with the library."""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from datetime import date, datetime
from fractions import Fraction
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import regex

MISSING_MARKERS = {None, "", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL"}


class Element:
    def __init__(self, tag: str, attributes: list):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def find_all(self, tag: str) -> list["Element"]:
        elements = [child for child in self.children if isinstance(child, Element)]
        return [
            descendant
            for child in elements
            for descendant in [child] * (child.tag == tag) + child.find_all(tag)
        ]

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = Element("", [])
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        element = Element(tag, attributes)
        self.path[-1].children.append(element)
        if tag not in ("br", "meta", "img"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_entries(page: dict) -> list[dict]:
    """Return each entry's parse status, plus the post fields if it lists a post."""
    divs = TreeBuilder(page["html"] or "").root.find_all("div")
    entries = [
        _parse_entry(div, page)
        for div in divs
        if "articleh" in div.attributes.get("class", "").split()
    ]
    page_metadata = {name: page[name] for name in ("page_id", "stock_id", "crawl_ts")}
    return [
        {**page_metadata, "entry_no": entry_no, **entry}
        for entry_no, entry in enumerate(entries, 1)
    ]


def _parse_entry(div: Element, page: dict) -> dict:
    spans = div.find_all("span")
    if len(spans) != 5:
        return {"status": "wrong_spans"}
    links = spans[2].find_all("a")
    if not links or "href" not in links[0].attributes:
        return {"status": "no_link"}
    link_stock_id, *rest = regex.sub(
        r"\.html", "", regex.sub("/news,", "", links[0].attributes["href"])
    ).split(",")
    if link_stock_id != page["stock_id"]:
        return {"status": "other_stock"}
    try:
        return {
            "status": "listed",
            "post_id": rest[0],
            "title": links[0].attributes["title"],
            "author_url": spans[3].find_all("a")[0].attributes["href"],
            "author_name": spans[3].find_all("font")[0].text(),
            "created_time": f"{page['crawl_ts'].year}-{spans[4].text()}",
        }
    except LookupError:
        return {"status": "incomplete"}


def extract_sightings(pages: list[dict]) -> list[dict]:
    """Return all listed posts in crawl order."""
    sorted_pages = sorted(pages, key=lambda page: (page["crawl_ts"], page["page_id"]))
    return [
        entry
        for page in sorted_pages
        for entry in parse_entries(page)
        if entry["status"] == "listed"
    ]


def group_by(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def deduplicate_by(rows, *key_columns: str) -> list[dict]:
    return [group[0] for group in group_by(rows, *key_columns).values()]


def select_columns(rows, *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def filter_by_watchlist(dataset, table_name: str) -> list[dict]:
    stock_ids = {row["stock_id"] for row in dataset["watchlist"]}
    return [row for row in dataset[table_name] if row["stock_id"] in stock_ids]


def words(text: str) -> list[str]:
    return regex.findall(r"\P{White_Space}+", text)


def corpus_tokens(text: str) -> list[str]:
    stripped = (
        regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", raw_token)
        for raw_token in text.split(" ")
    )
    return [token for token in stripped if token]


def dictionary(corpus: list[dict]) -> Counter:
    return Counter(token for row in corpus for token in corpus_tokens(row["text"]))


def segment(sentence: str, counts: Counter) -> list[str]:
    """Return the most probable segmentation by trying every first word and comparing exact fractions."""
    result, total = [], counts.total() or 1
    for run in regex.findall(
        r"[\u4e00-\u9fff]+|[^\u4e00-\u9fff\p{White_Space}]+", sentence
    ):
        if not "\u4e00" <= run[0] <= "\u9fff":
            result.append(run)
            continue
        best = {"": (Fraction(1), [])}
        for suffix in (run[start:] for start in reversed(range(len(run)))):
            word_lengths = [
                length
                for length in range(1, len(suffix) + 1)
                if length == 1 or suffix[:length] in counts
            ]
            best[suffix] = max(
                (
                    Fraction(counts[suffix[:length]] or 1, total)
                    * best[suffix[length:]][0],
                    [suffix[:length], *best[suffix[length:]][1]],
                )
                for length in word_lengths
            )
        result += best[run][1]
    return result


def parse_time(text: str | None) -> datetime | None:
    if not regex.fullmatch(r"(?a)\d{4}-\d\d-\d\d (?!24)\d\d:\d\d(:\d\d)?", text or ""):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


class Model:
    def __init__(self, rows: list[dict]):
        self.idf = {row["term"]: row["idf"] for row in rows}
        self.coef = {row["term"]: row["coef"] for row in rows}

    def features(self, tokens: list[str]) -> dict[str, float]:
        weights = {
            term: count * self.idf[term]
            for term, count in Counter(tokens).items()
            if term in self.idf
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        } | {"": 1.0}

    def decision(self, tokens: list[str]) -> float:
        return sum(
            weight * self.coef.get(term, 0.0)
            for term, weight in self.features(tokens).items()
        )

    def objective(
        self, samples: list[tuple[list[str], int]], cost: float = 1.0
    ) -> float:
        losses = (
            max(0.0, 1 - (2 * label - 1) * self.decision(tokens)) ** 2
            for tokens, label in samples
        )
        return sum(coef**2 for coef in self.coef.values()) / 2 + cost * sum(losses)


def fit_reference_model(
    samples: list[tuple[list[str], int]], cost: float = 1.0
) -> Model:
    """Minimise the squared-hinge objective using dual coordinate descent."""
    doc_freq = Counter(term for tokens, _ in samples for term in {"", *tokens})
    idf = {
        term: math.log((1 + len(samples)) / (1 + count)) + 1
        for term, count in doc_freq.items()
    }
    model = Model(
        [{"term": term, "idf": value, "coef": 0.0} for term, value in idf.items()]
    )
    rows = [
        {term: x * (2 * label - 1) for term, x in model.features(tokens).items()}
        for tokens, label in samples
    ]
    duals = [0.0] * len(rows)
    ridge = 1 / (2 * cost)
    max_step = 1.0
    rng = np.random.default_rng(0)
    while max_step > 1e-7:
        max_step = 0.0
        for i in rng.permutation(len(rows)):
            gradient = (
                sum(x * model.coef[term] for term, x in rows[i].items())
                - 1
                + ridge * duals[i]
            )
            step = max(
                -duals[i], -gradient / (sum(x * x for x in rows[i].values()) + ridge)
            )
            duals[i] += step
            max_step = max(max_step, abs(step))
            for term, x in rows[i].items():
                model.coef[term] += step * x
    return model


def fit_weighted_reference_model(
    samples: list[tuple[list[str], int]], n_copies: int
) -> Model:
    """Fit as if each sample appeared `n_copies` times, using Newton's method on the weighted distinct samples."""
    doc_freq = Counter(term for tokens, _ in samples for term in {"", *tokens})
    idf = {
        term: math.log((1 + n_copies * len(samples)) / (1 + n_copies * count)) + 1
        for term, count in doc_freq.items()
    }
    model = Model(
        [{"term": term, "idf": value, "coef": 0.0} for term, value in idf.items()]
    )
    features = [(model.features(tokens), 2 * label - 1) for tokens, label in samples]
    rows = np.array(
        [[sign * values.get(term, 0.0) for term in idf] for values, sign in features]
    )

    def gradient(coef: np.ndarray) -> np.ndarray:
        return coef - 2 * n_copies * np.maximum(0, 1 - rows @ coef) @ rows

    coef = np.zeros(len(idf))
    while np.linalg.norm(gradient(coef)) > 1e-6:
        active = rows[rows @ coef < 1]
        step = np.linalg.solve(
            np.eye(len(idf)) + 2 * n_copies * active.T @ active, gradient(coef)
        )
        line_search_grid = range(1, 2**30 + 1)
        coef -= (
            step
            * (
                1
                + bisect_left(
                    line_search_grid,
                    0,
                    key=lambda n: -gradient(coef - step * n / 2**30) @ step,
                )
            )
            / 2**30
        )
    model.coef = dict(zip(idf, coef))
    return model


def balance_corpus(corpus: list[dict]) -> list[dict]:
    """Downsample to equal class sizes, adding each row's `tokens` and `place` (zero-based index within its class)."""
    rows_by_label = [
        sorted((r for r in corpus if r["label"] == label), key=lambda r: r["doc_id"])
        for label in (0, 1)
    ]
    return [
        {**row, "place": index, "tokens": corpus_tokens(row["text"])}
        for index, pair in enumerate(zip(*rows_by_label))
        for row in pair
    ]


def parse_quote_files(files: list[dict]) -> list[dict]:
    numeric_columns = "close_price high_price low_price open_price previous_close price_change percent_change volume turnover"
    rows = []
    for file in files:
        for line in (
            file["file_bytes"]
            .decode("gbk", "replace")
            .replace("\r\n", "\n")
            .split("\n")
        ):
            fields = line.split(",")
            if len(fields) != 12 or not parse_time(f"{fields[0]} 00:00"):
                continue
            row = {
                name: (
                    float(text)
                    if regex.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
                    else None
                )
                for name, text in zip(numeric_columns.split(), fields[3:])
            }
            row.update(
                stock_id=file["stock_id"], trade_date=date.fromisoformat(fields[0])
            )
            row.update(
                stock_name=fields[2] or None,
                volume=int(fields[10]) if fields[10].isdigit() else None,
            )
            rows.append(row)
    return deduplicate_by(rows, "stock_id", "trade_date")


def smoothed_index(
    scored_posts: list[dict],
    quotes: list[dict],
    price_columns: list[str],
    all_days: bool,
) -> list[dict]:
    """Join each stock's daily sentiment index to its quotes, then forward-fill and add moving averages with pandas."""
    quotes_by_key = {
        (quote["stock_id"], quote["trade_date"]): quote for quote in quotes
    }
    dated_posts = [
        {**post, "day": post["created_time"].date()}
        for post in scored_posts
        if post["created_time"]
    ]
    daily_rows = []
    for key, posts in sorted(group_by(dated_posts, "stock_id", "day").items()):
        pos, neg = (
            sum(post["polarity"] == polarity for post in posts) for polarity in (1, 0)
        )
        if all_days or key in quotes_by_key:
            bi_simple = (pos - neg) / (pos + neg) if pos + neg else None
            quote = quotes_by_key.get(key, {})
            daily_rows.append(
                [
                    *key,
                    pos,
                    neg,
                    math.log1p(pos) - math.log1p(neg),
                    bi_simple,
                    *map(quote.get, price_columns),
                ]
            )
    value_columns = ["bi", "bi_simple", *price_columns]
    pdf = pd.DataFrame(
        daily_rows, columns=["stock_id", "post_date", "pos", "neg", *value_columns]
    )
    pdf[value_columns] = (
        pdf[value_columns].astype(float).groupby(pdf["stock_id"]).ffill()
    )
    for name in value_columns[:2]:
        pdf[f"{name}_ma"] = pdf.groupby("stock_id")[name].transform(
            lambda series: series.rolling(10).mean()
        )
    return pdf.astype(object).where(pdf.notna(), None).to_dict("records")
