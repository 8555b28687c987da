"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np
import pandas as pd


def address_groups(text: str | None) -> list[int] | None:
    parts = (text or "").split(".")
    if len(parts) == 4 and all(
        p.isascii() and p.isdigit() and len(p) <= 3 for p in parts
    ):
        octets = list(map(int, parts))
        return octets if max(octets) <= 255 else None
    return None


def is_external(text: str | None) -> bool:
    octets = address_groups(text)
    if octets is None:
        return False
    first, second = octets[:2]
    return not (
        first == 10 or (first == 172 and 16 <= second <= 31) or octets[:2] == [192, 168]
    )


def get_latest_records(lookups: list[dict], key: str) -> dict[str, dict]:
    sorted_rows = sorted(lookups, key=lambda row: (row["fetched_at"], row["lookup_id"]))
    return {row[key]: row for row in sorted_rows if row[key] is not None}


class _HtmlTreeParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("page")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(self.path[-1], tag, dict(attrs))
        if tag not in ("br", "hr", "img", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self.path.pop()

    def handle_comment(self, data):
        SubElement(self.path[-1], "comment")

    def handle_data(self, data):
        parent = self.path[-1]
        if len(parent) and parent[-1].tag == "text":
            parent[-1].text += data
        else:
            SubElement(parent, "text").text = data


def hosted_domains(pages: list[dict]) -> list[tuple[str, int, str]]:
    results = []
    for ip, page in get_latest_records(pages, "ip").items():
        parser = _HtmlTreeParser()
        parser.feed(page["html"] or "")
        parser.close()
        items = parser.path[0].findall(".//ul[@class='ResultListWrap']/li")
        ordered_items = (
            element for element in parser.path[0].iter() if element in items
        )
        rows = [item for item in ordered_items if "ReLists" in item.get("class", "")]
        for row_no, row in enumerate(rows, start=1):
            if domain := row.findtext("div[2]/a/text"):
                results.append((ip, row_no, domain))
    return results


def components(groups: Iterable[Iterable[str]]) -> dict[str, frozenset[str]]:
    """Map each node to its connected component, formed by merging overlapping groups."""
    component_by_node: dict[str, frozenset[str]] = {}
    for group in groups:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in group)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def pagerank(
    edges: set[tuple[str, str]], seeds: set[str], steps: int
) -> dict[str, float]:
    targets = defaultdict(list)
    for source, target in edges:
        targets[source].append(target)
    personalization = {
        node: (node in seeds) / len(seeds) for edge in edges for node in edge
    }
    scores = personalization
    for _ in range(steps):
        teleport_mass = sum(
            score * (0.15 if targets[node] else 1) for node, score in scores.items()
        )
        next_scores = {
            node: weight * teleport_mass for node, weight in personalization.items()
        }
        for source, target in edges:
            next_scores[target] += 0.85 * scores[source] / len(targets[source])
        scores = next_scores
    return scores


def time_respecting_reach(edges: set[tuple], origins: set[str]) -> list[tuple]:
    """Return (node, minimum hops, earliest arrival time) using breadth-first search over edges."""
    hops: dict[tuple, int] = {}
    frontier = {edge for edge in edges if edge[0] in origins}
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=0) + 1)
        frontier = {
            b
            for a in frontier
            for b in edges - hops.keys()
            if b[0] == a[1] and b[2] >= a[2]
        }
    arrivals = defaultdict(list)
    for (_, node, time), hop_count in hops.items():
        arrivals[node].append((hop_count, time))
    return [
        (node, *map(min, zip(*node_arrivals)))
        for node, node_arrivals in arrivals.items()
    ]


def area_under_curve(scores: Sequence[float], labels: Sequence[bool]) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels, bool)
    n_pos = is_positive.sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )
