r"""URL filtering with allow and block rules indexed by their rarest literal token.

A rule list is a table of any size, with a ``verdict`` and one of two kinds of ``rule``:

- A *site rule* such as ``example.net/en/`` matches that host and its subdomains when the URL path
  starts with the rule's path. The longest matching rule takes precedence.
- A *pattern* contains ``*`` or ``^`` and matches anywhere in the URL, case-insensitively. ``*``
  matches any text, and ``^`` matches one non-alphanumeric character or either end of the URL.
  Patterns apply only when no site rule matches, and again the longest takes precedence.

Tokens are runs of letters and digits. Each rule is indexed by whichever of its complete tokens
occurs in the fewest URLs. URLs are joined to the index on their tokens, and only the regular
expressions of those candidate rules are run. A rule with no complete token is tested on every URL.

Block rules win ties on length, and a URL with no matching rule gets the default verdict. A URL that
is null or lacks ``://`` has an empty host and path. Every row is classified regardless of its id or
URL length. Other columns are ignored, as are rules that are empty or whose verdict is neither
``allow`` nor ``block``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import (
    ascii_lower,
    broadcast_if_small,
    literal_rows,
    text_or_empty,
)
from linkflow.operators.joins import null_safe_join
from linkflow.operators.ranking import best_per
from linkflow.runtime import materialise

# An indexed rule takes about 200 bytes.
MAX_BROADCAST_RULES = 500_000

SITE_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)
# Pages with no useful training text: link farms, gambling, accounts, shops and downloads.
PATTERN_RULES = (
    ("block", "^spam^"),
    ("block", "^casino^"),
    ("block", "/wp-admin^"),
    ("block", "/wp-login.php^"),
    ("block", "/login^"),
    ("block", "/cart/*^checkout^"),
    ("block", "^add-to-cart="),
    ("block", "^sessionid="),
    ("block", "/download/*.exe^"),
)

_TOKEN_PATTERN = "[a-z0-9]+"


def default_rules(spark: SparkSession) -> DataFrame:
    """Return :data:`SITE_RULES` and :data:`PATTERN_RULES` as a DataFrame of rules."""
    return literal_rows(spark, SITE_RULES + PATTERN_RULES, "verdict", "rule")


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end."""
    return ascii_lower(F.regexp_extract(text_or_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host to ``?``, ``#`` or the end."""
    return F.regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex`` and the ``tokens`` a matching URL must contain."""
    rule = F.col("rule")
    is_site = ~rule.rlike("[*^]")
    host = F.substring_index(rule, "/", 1)
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    site_regex = F.concat(
        F.lit(r"^(?:[^/]*\.)?"),
        _escape_regex(ascii_lower(host)),
        F.lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    # Match each part between wildcards in an atomic group to avoid backtracking and keep time linear.
    parts = F.transform(
        F.split(ascii_lower(rule), r"\*"),
        lambda part: F.concat(
            F.lit("(?>.*?"),
            F.replace(_escape_regex(part), F.lit(r"\^"), F.lit(r"(?:\A|[^a-z0-9]|\z)")),
            F.lit(")"),
        ),
    )
    pattern_regex = F.concat(F.lit("(?s)^"), F.array_join(parts, ""))
    padded = ascii_lower(F.when(is_site, F.concat(F.lit("."), rule)).otherwise(rule))
    tokens = F.regexp_extract_all(
        padded, F.lit(f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"), 0
    )
    normalised = rules.select(
        text_or_empty("rule").alias("rule"), text_or_empty("verdict").alias("verdict")
    )
    return normalised.where(
        (rule != "") & F.col("verdict").isin("allow", "block")
    ).select(
        "rule",
        "verdict",
        is_site.alias("is_site"),
        F.when(is_site, site_regex).otherwise(pattern_regex).alias("regex"),
        F.when(F.size(tokens) > 0, tokens)
        .otherwise(F.array(F.lit("")))
        .alias("tokens"),
    )


def _explode_tokens(urls: DataFrame) -> DataFrame:
    """Explode each URL into one row per distinct token, plus one for the catch-all empty token."""
    tokens = F.regexp_extract_all(ascii_lower(F.col("url")), F.lit(_TOKEN_PATTERN), 0)
    return urls.withColumn(
        "token", F.explode(F.array_union(tokens, F.array(F.lit(""))))
    )


def build_rule_index(
    rules: DataFrame, urls: DataFrame, max_broadcast_rules: int = MAX_BROADCAST_RULES
) -> DataFrame:
    """Return one row per rule, keyed by its least frequent ``token`` in ``urls.url``."""
    compiled = _compile_rules(rules)
    rule_tokens = materialise(
        compiled.withColumn("token", F.explode("tokens")).drop("tokens")
    )
    token_filter = broadcast_if_small(rule_tokens.select("token"), max_broadcast_rules)
    url_tokens = (
        _explode_tokens(urls).select("token").join(token_filter, "token", "left_semi")
    )
    with_counts = null_safe_join(
        rule_tokens,
        url_tokens.groupBy("token").agg(F.count("*").alias("urls")),
        ["token"],
    )
    ranked = with_counts.fillna({"urls": 0}).withColumn("shortness", -F.length("token"))
    return best_per(ranked, ["rule", "verdict"], ["urls", "shortness", "token"]).drop(
        "shortness"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    default: str = "allow",
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``verdict`` and winning ``rule`` or ``pattern``."""
    urls = pages.select(F.col(id_column).alias("id"), text_or_empty("url").alias("url"))
    index = materialise(build_rule_index(rules, urls, max_broadcast_rules))

    url = F.col("url")
    candidates = _explode_tokens(urls).join(
        broadcast_if_small(index, max_broadcast_rules), "token"
    )
    host_path = F.when(F.col("is_site"), F.concat(extract_host(url), extract_path(url)))
    matches = candidates.where(
        F.regexp_instr(host_path.otherwise(ascii_lower(url)), "regex") > 0
    )
    precedence = F.struct("is_site", F.length("rule"), "verdict", "rule")
    best_matches = matches.groupBy("id", "url").agg(F.max(precedence).alias("by"))

    best_rule = F.col("by")
    return null_safe_join(urls, best_matches, ["id", "url"]).select(
        F.col("id").alias(id_column),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        F.when(best_rule.is_site, best_rule.rule).alias("rule"),
        F.coalesce(best_rule.verdict, F.lit(default)).alias("verdict"),
        F.when(~best_rule.is_site, best_rule.rule).alias("pattern"),
    )
