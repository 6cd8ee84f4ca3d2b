"""URL filters: explicit rules first, host reputation for the rest.

Labelled pages give bad and total counts per host. The share of bad pages is
shrunk through beta-binomial priors from suffix to registered domain to host,
and a host is blocked if the lower bound of its posterior exceeds a limit.

Unlabelled hosts inherit their domain's or suffix's prior. A NULL url, or one
without `://`, has an empty host and path and no rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
STRENGTH = 10.0  # labelled pages that each prior weighs
LIMIT = 0.5  # share of bad pages that the bound must exceed
DEVIATIONS = 1.645  # of the posterior below its mean
# Public suffixes of two labels: second-level labels under which anyone can register, by country.
_SECOND_LEVEL = """
uk co org me ltd plc net sch ac gov nhs police
au com net org edu gov asn id
nz co net org ac govt geek gen kiwi maori school iwi health mil cri
jp co or ne ac ad ed go gr lg
kr co or ne re pe go ac hs ms es sc kg mil
cn com net org edu gov ac mil
tw com net org edu gov idv mil game ebiz club
hk com net org edu gov idv
sg com net org edu gov per
my com net org edu gov mil name
in co net org firm gen ind ac edu res gov mil nic
pk com net org edu gov fam biz web
bd com net org edu gov ac mil
lk com net org edu gov sch ac ltd
np com net org edu gov mil
id co or web sch ac go mil net my biz desa ponpes
th co or in ac go mi net
vn com net org edu gov ac biz info name pro health int
ph com net org edu gov ngo mil
kh com net org edu gov per mil
br com net org edu gov blog wiki eco art adv eng ind inf jus med mil mp psi rec srv tur tv
ar com net org edu gob gov int mil tur musica mutual coop
mx com net org edu gob
co com net org edu gov nom mil
pe com net org edu gob nom mil
ve com net org edu gob co info web mil
ec com net org edu gob fin info med pro mil
uy com net org edu gub mil
py com net org edu gov coop mil
bo com net org edu gob int mil tv web
za co net org web ac gov edu law mil nom school
ke co or ne ac go me mobi info sc
ng com net org edu gov name mobi sch mil i
gh com org edu gov mil
tz co or ne ac go sc me mobi info hotel mil tv
ug co or ne ac go sc com org
zw co org ac gov mil
zm co com net org edu gov ac biz info mil sch
eg com net org edu gov eun mil name sci
ma co net org ac gov press
tr com net org edu gov gen web info biz av bbs bel dr k12 kep mil name pol tel tsk tv
il co net org ac gov muni k12 idf
sa com net org edu gov med pub sch
ae co net org ac gov sch mil
kw com net org edu gov emb ind
qa com net org edu gov name sch mil
lb com net org edu gov
jo com net org edu gov name sch mil
ir co net org ac gov sch id
ua com net org edu gov in kiev kyiv lviv odessa kharkov dp
pl com net org edu gov info biz waw
hu co org info priv sport
ro com org info nom store firm rec arts nt tm www
pt com org edu gov net int nome publ
es com org edu gob nom
it gov edu
fr com asso nom prd tm gouv
gr com net org edu gov
cy com net org ac gov biz ltd press pro tm
at co or ac gv
rs co org edu ac gov in
ru com net org pp msk spb
by com gov mil of
kz com net org edu gov mil
"""
SUFFIXES = [f"{second}.{top}" for top, *seconds in map(str.split, _SECOND_LEVEL.strip().splitlines()) for second in seconds]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: tuple[tuple[str, str, str], ...], value) -> Column:
    """`value` of the longest rule that fits `host` and `path`, else NULL."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda host, path: ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
    return F.coalesce(*[F.when(fits(r[1], r[2]), F.lit(value(r))) for r in ordered])


def reputation(outcomes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Posterior (mean and weight) per host, domain and suffix from rows (host, bad 0 or 1)."""
    hosts = outcomes.filter("host != '' and bad is not null").groupBy("host").agg(F.sum("bad").alias("bad"), F.count("*").alias("n"))
    hosts = hosts.select("*", domain_of("host").alias("domain"), suffix_of("host").alias("suffix"))
    total = hosts.agg(F.sum("bad"), F.sum("n")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)

    def shrunk(counts: DataFrame, prior: Column, name: str) -> DataFrame:
        return counts.withColumn(f"{name}_share", (F.col("bad") + STRENGTH * prior) / (F.col("n") + STRENGTH)).withColumn(f"{name}_n", F.col("n"))

    sums = [F.sum("bad").alias("bad"), F.sum("n").alias("n")]
    suffixes = shrunk(hosts.groupBy("suffix").agg(*sums), F.lit(overall), "suffix").select("suffix", "suffix_share")
    domains = shrunk(hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix"), F.col("suffix_share"), "domain").select("domain", "domain_share")
    hosts = shrunk(hosts.join(domains, "domain"), F.col("domain_share"), "host").select("host", "host_share", "host_n")
    return hosts, domains, suffixes, overall


def domain_of(host: str | Column) -> Column:
    """The registered domain: one label more than the public suffix."""
    name = F.substring_index(host, ":", 1)
    return F.when(_two_labels(name), F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))


def suffix_of(host: str | Column) -> Column:
    """The public suffix: two labels where SUFFIXES has them, else the last."""
    name = F.substring_index(host, ":", 1)
    return F.when(_two_labels(name), F.substring_index(name, ".", -2)).otherwise(F.substring_index(name, ".", -1))


def _two_labels(name: Column) -> Column:
    return F.substring_index(name, ".", -2).isin(SUFFIXES)


def judge(pages: DataFrame, outcomes: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url)."""
    hosts, domains, suffixes, overall = reputation(outcomes)
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = split.select("host").distinct().select("host", domain_of("host").alias("domain"), suffix_of("host").alias("suffix"))
    known = known.join(hosts, "host", "left").join(domains, "domain", "left").join(suffixes, "suffix", "left")
    share = F.coalesce("host_share", "domain_share", "suffix_share", F.lit(overall))
    weight = F.coalesce("host_n", F.lit(0)) + STRENGTH
    bound = share - DEVIATIONS * F.sqrt(share * (1 - share) / (weight + 1))
    known = known.select("host", share.alias("bad_share"), bound.alias("bad_at_least"))
    rule, action = _first_rule(rules, lambda r: r[1] + r[2]), _first_rule(rules, lambda r: r[0])
    learned = F.when(F.col("bad_at_least") > LIMIT, "block").otherwise("allow")
    return split.join(known, "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(action, learned).alias("verdict"), "bad_share")


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(host, bad): pages whose address ends in the id of a labelled document; bad
    if that is toxic or of low quality."""
    doc = F.regexp_extract("url", r"/(\d{1,18})(?:\.html|/)?(?:[?#].*)?$", 1)
    ids = pages.select(host_of(F.col("url")).alias("host"), F.nullif(doc, F.lit("")).cast("long").alias("doc_id"))
    bad = F.greatest(F.coalesce("toxic", F.lit(0)), 1 - F.coalesce("quality", F.lit(1))).cast("int")
    return ids.filter("doc_id is not null").join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("host", "bad")
