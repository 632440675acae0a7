"""Name tokens extracted from an HTML element's class, id, role, itemprop or custom tag."""

import re
from collections.abc import Mapping

# Name tokens that identify adverts and other non-article content.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising promo sponsor sponsored".split()
)
BOILERPLATE_NAMES = ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup recommended related replies reply respond share sharing side sidebar signup social "
    "subscribe toolbar widget".split()
)
# Headers are also boilerplate, unless they belong to the article.
HEADER_NAMES = frozenset("head header topbar".split())

_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-comments" or "tag-social" describe an element's state or topic, not its role.
_STATE_CLASS_RE = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_A-Z]\S*")
# Tokens that often appear in compound names with no separator, such as "commentlist" or "mainmenu".
_COMPOUND_NAME_RE = re.compile(
    r"\A(ads(?=by|lot|ense)|advert|comment(?!ar|at)|cookie)|(footer|menu|nav|sidebar)\Z"
)


def extract_name_tokens(tag: str, attributes: Mapping[str, str]) -> tuple[str, ...]:
    """Return an element's lowercase name tokens. The tag is included only for custom elements."""
    raw_names = [tag] * ("-" in tag) + [
        attributes[name] for name in _NAMING_ATTRIBUTES if name in attributes
    ]
    tokens = (
        token.lower()
        for value in raw_names
        for token in _WORD_RE.findall(_STATE_CLASS_RE.sub("", value))
    )
    return tuple(
        match[0] if (match := _COMPOUND_NAME_RE.search(token)) else token
        for token in tokens
    )
