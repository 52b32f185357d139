"""URL filtering using a broadcast trie over reversed host labels and path segments."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract

from matchloom.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"

# Maximum combined number of trie nodes and rules. Every Python worker holds a copy, at about 200 bytes per entry.
MAX_TRIE_SIZE = 2_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ROOT = 0
# Edge from a host node to its paths. Host labels never contain a slash, so it cannot collide with one.
_PATHS = "/"


class RuleTrie:
    """Rules like ``example.net/en/``, which fit a host and its subdomains if the path starts with the rule's.

    ``steps`` leads from a node and a label or a whole segment to the next node. A rule's path may end within a
    segment, so ``endings`` lists a node's rules by what follows their last slash, grouped by its length.
    """

    def __init__(self, steps: dict | None = None, endings: dict | None = None):
        self.steps: dict[tuple[int, str], int] = steps or {}
        self.endings: dict[int, dict[int, dict[str, tuple]]] = endings or {}

    def add(self, rule: str, verdict: str) -> None:
        host, slash, path = rule.partition("/")
        if not host or ":" in host[-1:]:
            raise ValueError(
                f"A rule is a host and an optional path, without a scheme: {rule!r}"
            )
        *segments, last_segment = path.split("/")
        labels = host.encode().lower().decode().split(".")[::-1]
        node = _ROOT
        for edge in [*labels, _PATHS, *segments] if slash else labels:
            node = self.steps.setdefault((node, edge), len(self.steps) + 1)
        rules = self.endings.setdefault(node, {}).setdefault(len(last_segment), {})
        ranked_rule = (len(rule), len(host), verdict == BLOCK, rule, verdict)
        rules[last_segment] = max(ranked_rule, rules.get(last_segment, ranked_rule))

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the highest-precedence matching rule and its verdict, or ``(None, None)`` if no rule matches."""
        return max(self._matches(host, path), default=(None, None))[-2:]

    def _matches(self, host: str, path: str) -> Iterator[tuple]:
        segments, host_node = path.split("/")[1:], _ROOT
        for label in reversed(host.split(".")):
            host_node = self.steps.get((host_node, label))
            if host_node is None:
                return
            yield from self._ending_in(host_node, "")
            node = self.steps.get((host_node, _PATHS))
            for segment in segments:
                if node is None:
                    break
                yield from self._ending_in(node, segment)
                node = self.steps.get((node, segment))

    def _ending_in(self, node: int, segment: str) -> Iterator[tuple]:
        for length, rules in self.endings.get(node, {}).items():
            if segment[:length] in rules:
                yield rules[segment[:length]]


def classify_urls(
    pages: DataFrame,
    allow: Iterable[str] = (),
    block: Iterable[str] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` (or null), the ``verdict`` and the ``url``.

    The longest matching rule wins; ties go to the longer host, then to block rules. If no rule matches, the verdict
    is ``default``. A rule without a slash matches any path, including an empty one.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased and any port retained.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Every row is
    classified, including duplicates and rows with a null id.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    trie, n_rules = RuleTrie(), 0
    for verdict, rules in ((ALLOW, allow), (BLOCK, block)):
        for rule in rules:
            trie.add(rule, verdict)
            n_rules += 1
            if n_rules + len(trie.steps) > MAX_TRIE_SIZE:
                raise ValueError(
                    f"The rules are too many to broadcast: over {MAX_TRIE_SIZE} nodes and rules"
                )
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        (trie.steps, trie.endings)
    )

    @arrow_udf("rule string, verdict string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            RuleTrie(*broadcast_trie.value).longest_match,
            hosts.to_pylist(),
            paths.to_pylist(),
        )
        return pa.array(
            list(matches), pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return (
        pages.select(
            "page_id", "url", ascii_lower(host).alias("host"), path.alias("path")
        )
        .withColumn("match", longest_match("host", "path"))
        .withColumn("verdict", coalesce("match.verdict", lit(default)))
        .select("page_id", "host", "path", "match.rule", "verdict", "url")
    )
