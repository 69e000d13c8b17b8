"""Parse, classify and build the URLs of a league's site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDINGS = "standings"
PLAYOFFS = "playoffs"
ROSTER = "roster"
CONTRACTS = "contracts"
PLAYER = "player"
OTHER = "other"

GAME_LOG = "gamelog"

_SITE = r"\Ahttps://([^/]+)"
_TEAM = "[A-Z0-9]{3}"
_SEASON = "[0-9]{4}"

# Full path pattern for each page kind, with the most common kind first.
_PATHS = {
    PLAYER: r"/players/[a-z0-9]/[a-z0-9]+\.html",
    STANDINGS: "/",
    ROSTER: rf"/teams/{_TEAM}/{_SEASON}\.html",
    CONTRACTS: rf"/contracts/{_TEAM}\.html",
    PLAYOFFS: rf"/playoffs/{_SEASON}\.html",
}
KNOWN_KINDS = tuple(_PATHS)


def _capture(text: Column, pattern: str, group: int) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def is_kind(url: Column, *kinds: str) -> Column:
    """Check whether the URL matches one of the given page kinds."""
    path_pattern = "|".join(_PATHS[kind] for kind in kinds)
    return url.rlike(rf"{_SITE}(?:{path_pattern})\z")


def kind_of(url: Column) -> Column:
    """Classify the URL by page kind, returning ``other`` if it matches no known pattern."""
    return F.coalesce(
        *[F.when(is_kind(url, kind), kind) for kind in _PATHS], F.lit(OTHER)
    )


def site_of(url: Column) -> Column:
    """Extract the host from ``https://<site>/...``; null for any other URL."""
    return _capture(url, f"{_SITE}/", 1)


def path_of(url: Column) -> Column:
    """Extract everything after the host. The path of a player page is that player's link."""
    return _capture(url, f"(?s){_SITE}(/.*)", 2)


def team_of(url: Column) -> Column:
    """Extract the team code from a roster or contracts URL; null for any other URL."""
    pattern = rf"{_SITE}/(?:teams|contracts)/({_TEAM})"
    return F.when(is_kind(url, ROSTER, CONTRACTS), F.regexp_extract(url, pattern, 2))


def is_contracts_path(href: Column) -> Column:
    """Check whether ``href`` is a site-relative link to a contracts page."""
    return href.rlike(rf"\A{_PATHS[CONTRACTS]}\z")


def is_season(text: Column) -> Column:
    """Check whether the text is a four-digit season, as used in URL paths."""
    return text.rlike(rf"\A{_SEASON}\z")


def season_of(url: Column) -> Column:
    """Extract the season from a roster or playoffs URL; null for any other URL."""
    pattern = rf"{_SITE}/(?:playoffs|teams/{_TEAM})/({_SEASON})\.html\z"
    return _capture(url, pattern, 2).cast("int")


def page_url(site: Column, path: Column) -> Column:
    """Build a URL from a site and a path."""
    return F.concat(F.lit("https://"), site, path)


def standings_url(site: Column) -> Column:
    """Build the URL of the league's home page, which shows the standings."""
    return page_url(site, F.lit("/"))


def playoffs_url(site: Column, season: int) -> Column:
    """Build the URL of the page that lists a season's playoff teams."""
    return page_url(site, F.lit(f"/playoffs/{season}.html"))


def roster_url(site: Column, team: Column, season: int) -> Column:
    """Build the URL of a team's roster page for a season."""
    return page_url(site, F.format_string(f"/teams/%s/{season}.html", team))


def contracts_url(site: Column, team: Column) -> Column:
    """Build the URL of a team's contracts page."""
    return page_url(site, F.format_string("/contracts/%s.html", team))


def game_log_path(player_path: Column, season: int | str) -> Column:
    """Convert a player page path to the path of that player's game log for a season."""
    return F.regexp_replace(player_path, r"\.html\z", f"/{GAME_LOG}/{season}")
