"""Recursive reference implementation of the URL path template tree. Does not handle hexadecimal IDs in paths."""

import re
from collections import defaultdict
from math import sqrt
from typing import NamedTuple


class Page(NamedTuple):
    page_id: int
    segments: list[str]
    is_bad: bool | None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_known_labels(pages):
    return [page.is_bad for page in pages if page.is_bad is not None]


def z_score(pages_a, pages_b):
    labels_a = get_known_labels(pages_a)
    labels_b = get_known_labels(pages_b)
    if not labels_a or not labels_b or len(set(labels_a + labels_b)) == 1:
        return 0
    pooled_rate = sum(labels_a + labels_b) / len(labels_a + labels_b)
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / len(labels_a) + 1 / len(labels_b))
    )
    return (
        abs(sum(labels_a) / len(labels_a) - sum(labels_b) / len(labels_b)) / std_error
    )


def assign_branch_names(pages, level, settings):
    buckets = defaultdict(list)
    for segment, branch in group_by(pages, lambda page: page.segments[level]).items():
        other_pages = [page for page in pages if page.segments[level] != segment]
        if len(branch) >= settings.min_pages and (
            not other_pages or z_score(branch, other_pages) >= settings.min_z_score
        ):
            buckets[
                100
                * sum(get_known_labels(branch))
                // max(len(get_known_labels(branch)), 1)
            ] += branch
    groups, previous_bucket = [], None
    for _, bucket in sorted(buckets.items()):
        if (
            previous_bucket is None
            or z_score(bucket, previous_bucket) >= settings.min_z_score
        ):
            groups.append(set())
        groups[-1] |= {page.segments[level] for page in bucket}
        previous_bucket = bucket
    return {
        segment: f"{{{min(group)}|*}}" if len(group) > 1 else segment
        for group in groups
        for segment in group
    }


def infer_templates(pages, settings, prefix=()):
    level = len(prefix)
    yield "/" + "/".join(prefix), [
        page for page in pages if len(page.segments) == level
    ]
    descendants = [page for page in pages if len(page.segments) > level]
    branch_names = assign_branch_names(descendants, level, settings)
    for name, branch in group_by(
        descendants, lambda page: branch_names.get(page.segments[level], "*")
    ).items():
        yield from infer_templates(branch, settings, (*prefix, name))


def score_pages(rows, settings):
    """Map each page ID to its template and smoothed bad-page rate, given (page_id, host, path, is_bad) rows."""

    def smooth_rate(pages, prior):
        return (sum(get_known_labels(pages)) + settings.smoothing * prior) / (
            len(get_known_labels(pages)) + settings.smoothing
        )

    pages_by_host, scores = defaultdict(list), {}
    for page_id, host, path, is_bad in rows:
        segments = re.split(
            "/+", re.sub("[0-9]+", "{n}", path).strip("/"), maxsplit=settings.depth - 1
        )
        pages_by_host[host].append(
            Page(page_id, [segment for segment in segments if segment], is_bad)
        )
    labels = get_known_labels(
        page for pages in pages_by_host.values() for page in pages
    )
    for pages in pages_by_host.values():
        host_rate = smooth_rate(pages, sum(labels) / len(labels))
        for template, matches in infer_templates(pages, settings):
            scores |= dict.fromkeys(
                (page.page_id for page in matches),
                (template, smooth_rate(matches, host_rate)),
            )
    return scores
