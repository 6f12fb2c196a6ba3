"""Slow, pure-Python reference implementations of logic that SQL can't express, used to verify the Spark jobs."""

from __future__ import annotations

import dataclasses
import functools
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from html.parser import HTMLParser

import numpy as np

from laborlake.functions.page_fields import DEFAULT_SITE
from tests.support import read_distinct_rows, read_landed_rows

_VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "wbr",
}


@dataclasses.dataclass
class Node:
    tag: str
    attributes: dict[str, str]
    children: list[Node | str] = dataclasses.field(default_factory=list)

    def pieces(self) -> list[str]:
        if self.tag in ("script", "style"):
            return []
        return [
            fragment
            for child in self.children
            for fragment in ([child] if isinstance(child, str) else child.pieces())
        ]

    def text(self, separator: str) -> str:
        return separator.join(
            fragment.strip() for fragment in self.pieces() if fragment.strip()
        )

    def select(
        self, tags: str, attribute: str | None = None, substrings: Sequence[str] = ("",)
    ) -> Iterator[Node]:
        for child in self.children:
            if isinstance(child, Node):
                value = child.attributes.get(attribute) if attribute else ""
                if (
                    child.tag in tags.split()
                    and value is not None
                    and any(substring in value for substring in substrings)
                ):
                    yield child
                yield from child.select(tags, attribute, substrings)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs})
        self.path[-1].children.append(node)
        if tag not in _VOID_ELEMENTS:
            self.path.append(node)

    def handle_endtag(self, tag):
        self.handle_comment("")
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_comment(self, data):
        self.path[-1].children.append(Node("#break", {}))

    handle_decl = handle_pi = handle_comment

    def handle_data(self, data):
        children = self.path[-1].children
        children.append(
            children.pop() + data
            if children and isinstance(children[-1], str)
            else data
        )


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def to_mojibake(text: str) -> str:
    return text.encode().decode("cp1252")


def repair_mojibake(
    text: str, letters: str = "éèáàóòíñçüöä", longest_first: bool = False
) -> str:
    extra_replacements = (
        {**{char: char for char in "–—•…"}, chr(0x200B): "", chr(0x200A): " "}
        if longest_first
        else {}
    )
    rules = [
        (to_mojibake(char), replacement)
        for char, replacement in {**extra_replacements, "’": "'", "“": '"'}.items()
    ]
    rules += [(to_mojibake("…")[:2], '"'), ("Â", "")]
    rules += [(to_mojibake(letter).replace("\xa0", " "), letter) for letter in letters]
    return functools.reduce(lambda result, rule: result.replace(*rule), rules, text)


def normalize_text(text: str) -> str:
    lines = (
        re.sub("[\t ]+", " ", unicodedata.normalize("NFKC", text)).strip().split("\n")
    )
    collapsed_lines = [
        line if line.strip() else ""
        for previous, line in zip(["-", *lines], lines)
        if (previous + line).strip()
    ]
    return "\n".join(collapsed_lines)


def clean_text(text: str | None) -> str | None:
    return None if text is None else normalize_text(repair_mojibake(text))


def plain_description(html: str | None) -> str:
    return normalize_text(repair_mojibake(parse_html(html).text("\n"), letters=""))


def to_absolute_url(href: str) -> str | None:
    url = re.sub("^(?=/)", DEFAULT_SITE.base_url, href)
    return url if url[:4] == "http" else None


def embedded_descriptions(page: Node) -> Iterator[str | None]:
    for script in page.select("script", "type"):
        try:
            content = json.loads(
                "".join(child for child in script.children if isinstance(child, str))
            )
        except ValueError:
            continue
        for item in content if isinstance(content, list) else [content]:
            match item:
                case {"@type": "JobPosting", "description": description}:
                    if script.attributes[
                        "type"
                    ] == "application/ld+json" and isinstance(description, str | None):
                        yield description
                    break
                case dict():
                    continue
            break


def description_sources(page: Node) -> Iterator[tuple[int, str | None]]:
    yield from ((1, text) for text in embedded_descriptions(page))
    yield from (
        (2, node.text("\n"))
        for node in page.select("div", "class", DEFAULT_SITE.description_classes)
    )
    fallbacks = (
        node.text("\n")
        for node in page.select("div section", "class", DEFAULT_SITE.fallback_classes)
    )
    yield from ((3, text) for text in fallbacks if len(text) > 100)
    yield from (
        (4, node.text("\n")) for tag in ("main", "article") for node in page.select(tag)
    )


def extract_page_fields(html: str | None) -> dict:
    """Extract every field that the page operators produce for a single page."""
    page = parse_html(html)
    raw_text = "".join(page.pieces())
    titles = [
        *page.select("h1", "class", [DEFAULT_SITE.title_class]),
        *page.select("h1"),
    ]
    company = next(page.select("a", "href", [DEFAULT_SITE.company_path]), None)
    header_lines = (
        node.text("")
        for node in page.select("span div", "class", [DEFAULT_SITE.location_class])
    )
    locations = (
        line
        for line in header_lines
        if set(re.findall(r"\w+", line.lower())) & set(DEFAULT_SITE.place_words)
    )
    tier, description = next(description_sources(page), (None, None))
    employment_types = re.findall(
        r"\b(?:(?:full|part).?time|contract|internship|temporary|freelance)\b",
        raw_text.lower(),
    )
    flexibility_labels = {"remote": "Remote", "hybrid": "Hybrid", "on-?site": "On-site"}
    return {
        "line_text": page.text("\n"),
        "tight_text": page.text(""),
        "raw_text": raw_text,
        "job_title": clean_text(titles[0].text("")) if titles else None,
        "company": company and clean_text(company.text("")),
        "company_url": company and to_absolute_url(company.attributes["href"]),
        "location": next(locations, None),
        "found": tier == 1,
        "description": description if tier == 1 else None,
        "tier": tier,
        "job_description": plain_description(clean_text(description)),
        "employment_type": employment_types[0].title() if employment_types else None,
        "job_flexibility": next(
            (
                label
                for pattern, label in flexibility_labels.items()
                if re.search(pattern, raw_text.lower())
            ),
            None,
        ),
    }


def _read_successful_fetches(folder: str, table: str) -> list[dict]:
    return [
        page
        for page in read_distinct_rows(folder, table)
        if page["status"] is not None and page["status"] < 400
    ]


@functools.cache
def postings(folder: str) -> list[dict]:
    return [
        page | extract_page_fields(page["html"]) | {"job_link": page["url"]}
        for page in _read_successful_fetches(folder, "detail_pages")
    ]


@functools.cache
def listing_links(folder: str) -> list[dict]:
    return [
        page
        | {
            "item_no": item_no,
            "href": link.attributes["href"],
            "job_link": to_absolute_url(link.attributes["href"]),
        }
        for page in _read_successful_fetches(folder, "listing_pages")
        for item_no, item in enumerate(parse_html(page["html"]).select("li"))
        if (link := next(item.select("a", "href"), None))
    ]


def first_seen_links(folder: str) -> list[dict]:
    """Return the first occurrence of each link per run, in discovery order."""
    latest_first = sorted(
        postings(folder),
        key=lambda page: (page["fetched_at"], page["fetch_id"]),
        reverse=True,
    )
    earliest_fetch_ids = {
        (page["run_id"], page["url"]): page["fetch_id"] for page in latest_first
    }
    valid_links = [link for link in listing_links(folder) if link["job_link"]]
    seen: dict[tuple, dict] = {}
    for link in sorted(
        valid_links,
        key=lambda link: (
            link["run_id"],
            link["page_no"],
            link["item_no"],
            link["job_link"],
        ),
    ):
        key = (link["run_id"], link["job_link"])
        seen.setdefault(
            key, link | {"sightings": 0, "fetch_id": earliest_fetch_ids.get(key)}
        )["sightings"] += 1
    return list(seen.values())


def listed_postings(folder: str) -> list[dict]:
    fetch_ids = {link["fetch_id"] for link in first_seen_links(folder)}
    return [posting for posting in postings(folder) if posting["fetch_id"] in fetch_ids]


def sorted_words(title: str) -> str:
    return " ".join(sorted(title.lower().split()))


def lcs_similarities(title: str, candidates: Sequence[str]) -> np.ndarray:
    """Compute longest common subsequence similarity by dynamic programming, vectorized over ``candidates``."""
    code_points, lengths = padded(tuple(candidates))
    dp = np.zeros((len(candidates), code_points.shape[1] + 1), np.int16)
    for char in title:
        dp[:, 1:] = np.maximum(dp[:, 1:], dp[:, :-1] + (code_points == ord(char)))
        dp = np.maximum.accumulate(dp, axis=1)
    total_lengths = lengths + len(title)
    return np.where(
        total_lengths == 0, 100, 200.0 * dp[:, -1] / np.maximum(total_lengths, 1)
    )


@functools.lru_cache(maxsize=4)
def padded(texts: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(text) for text in texts])
    return (
        np.array(
            [
                [*map(ord, text)] + [-1] * (lengths.max() + 1 - len(text))
                for text in texts
            ]
        ),
        lengths,
    )


@functools.cache
def taxonomy(folder: str) -> list[tuple]:
    rows = sorted(
        read_landed_rows(folder, "occupation_titles"), key=lambda row: row["title_pos"]
    )
    return list(
        zip(
            *(
                (row["title_pos"], row["title"].lower(), sorted_words(row["title"]))
                for row in rows
                if row["title"]
            )
        )
    )


@functools.cache
def title_match(folder: str, title: str) -> dict:
    positions, names, token_sorted_names = taxonomy(folder)
    scores = lcs_similarities(sorted_words(title), token_sorted_names)
    best_idx = scores.argmax()
    score = float(scores[best_idx].round(2))
    return {
        "job_title": title,
        "title_pos": positions[best_idx],
        "mapped_onet_title": names[best_idx],
        "onet_score": score,
    }
