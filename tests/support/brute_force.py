"""Slow, pure Python reference implementations, independent of the library's algorithms."""

from __future__ import annotations

import os.path
import re
from datetime import date, timedelta
from html.parser import HTMLParser
from urllib.parse import unquote, urlsplit

from namesake.functions.names import BUILT_IN_STOPWORDS, PUNCTUATION
from namesake.schemas import MAPPED_FIELDS


def name_key(name: str, stopwords=BUILT_IN_STOPWORDS) -> str | None:
    translation_table = str.maketrans({"&": " AND ", **dict.fromkeys(PUNCTUATION, " ")})
    words = (
        " ".join(name.upper().translate(translation_table).split())
        .removeprefix("THE ")
        .split()
    )
    non_stopword_indices = [n for n, word in enumerate(words) if word not in stopwords]
    return (
        " ".join(words[: non_stopword_indices[-1] + 1])
        if non_stopword_indices
        else None
    )


def edit_distance(left: str, right: str, substitution_cost: int = 1) -> int:
    row = range(len(right) + 1)
    for n, left_char in enumerate(left, 1):
        prev_row, row = row, [n]
        for diagonal, upper, right_char in zip(prev_row, prev_row[1:], right):
            cost = substitution_cost * (left_char != right_char)
            row.append(min(diagonal + cost, upper + 1, row[-1] + 1))
    return row[-1]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def trigrams(key: str) -> set[str]:
    return {f"  {key} "[start : start + 3] for start in range(len(key) + 1)}


def fuzzy_score(left: str, right: str) -> float:
    edit_similarity = 1 - 2 * edit_distance(left, right) / (len(left) + len(right))
    return 0.7 * jaccard(set(left.split()), set(right.split())) + 0.3 * edit_similarity


def is_fuzzy_pair(left: str, right: str) -> bool:
    shares_word = not set(left.split()).isdisjoint(right.split())
    return left[0] == right[0] and abs(len(left) - len(right)) <= 10 and shares_word


def token_set_ratio(left: str, right: str) -> float:
    left_tokens = set(left.split())
    right_tokens = set(right.split())
    shared = sorted(left_tokens & right_tokens)
    s, a, b = (
        " ".join(shared + sorted(diff))
        for diff in ((), left_tokens - right_tokens, right_tokens - left_tokens)
    )
    # A substitution cost of 2 gives the indel distance: characters outside the LCS.
    return max(
        1 - edit_distance(x, y, 2) / len(x + y) for x, y in ((s, a), (s, b), (a, b))
    )


class _AnchorParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.found, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self.inside = bool(hrefs)
            self.found += [[href, ""] for href in hrefs[:1]]

    def handle_endtag(self, tag):
        self.inside = self.inside and tag != "a"

    def handle_data(self, data):
        if self.inside and self.cdata_elem not in ("script", "style"):
            self.found[-1][1] += data


def links(html: str | None) -> list[tuple[int, str, str]]:
    parser = _AnchorParser()
    parser.feed(html or "")
    parser.close()
    return [(pos, href, text.strip()) for pos, (href, text) in enumerate(parser.found)]


def find_workbook_link(page: dict) -> tuple[int | None, str | None]:
    for pos, href, text in links(page["html"]):
        normalized = [" ".join(part.lower().split()) for part in (href, text)]
        if any("licensed or approved companies.xls" in part for part in normalized):
            page_url = urlsplit(page["url"])
            origin = (
                f"{page_url.scheme}://{page_url.netloc}"
                if page_url.scheme and page_url.netloc
                else ""
            )
            return (
                pos,
                {"//": "https:"}.get(href[:2], origin if href[:1] == "/" else "")
                + href,
            )
    return None, None


def find_page_download(page: dict, downloads: list[dict]) -> int | None:
    link = find_workbook_link(page)[1]
    downloads_in_window = [
        (download["fetched_at"], download["file_id"])
        for download in downloads
        if download["url"] == link
        and timedelta(0)
        <= download["fetched_at"] - page["fetched_at"]
        <= timedelta(hours=1)
    ]
    return max(downloads_in_window)[1] if downloads_in_window else None


def archive_name(url: str, file_type: str, archive_date: date) -> str:
    default_stem = "Licensed Or Approved Companies"
    name = (
        unquote(urlsplit(url).path.rstrip("/").rpartition("/")[2])
        or f"{default_stem}.xls"
    )
    stem, extension = os.path.splitext(re.sub(r'[<>:"/\\|?*]', "_", name))
    return f"{stem.strip() or default_stem}_{archive_date:%m%d%Y}{extension or '.' + file_type}"


def apply_edits_sequentially(table: list[dict], edits: list[dict]) -> list[tuple]:
    """Deduplicate the edits and apply them one at a time in (edited_at, edit_id) order."""

    def has_same_name(row: dict, edit: dict) -> bool:
        names = row["source_name"], edit["source_name"]
        return (
            None not in names and len({name.rstrip(" ").lower() for name in names}) == 1
        )

    rows = [dict(row) for row in table]
    unique_edits = {(edit["edited_at"], edit["edit_id"]): edit for edit in edits}
    for _, edit in sorted(unique_edits.items()):
        if edit["edit_kind"] == "insert":
            rows.append({**edit, "add_dt": edit["edited_at"]})
        elif edit["edit_kind"] == "delete":
            rows = [row for row in rows if not has_same_name(row, edit)]
        elif edit["edit_kind"] == "update":
            changes = {
                field: edit[field] for field in MAPPED_FIELDS if edit[field] is not None
            }
            rows = [row | changes if has_same_name(row, edit) else row for row in rows]
    return [
        tuple(map(row.get, ("source_name", *MAPPED_FIELDS, "add_dt"))) for row in rows
    ]
