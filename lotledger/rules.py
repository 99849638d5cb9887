"""Classification constants and the tunable rule set shared by every analysis.

An analysis counts a document as a *sale* when it is a qualifying deed, labels
each party ``corp`` or ``person`` by keywords in its name, and drops fiduciary
parties.  All of these knobs live in :class:`Rules`, so a caller can re-run an
analysis with other constants without editing any query.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from decimal import Decimal

# Case-sensitive substrings that mark a party name as a company.
CORP_KEYWORDS = ("LLC", "CORP", "INC", "BANK", "ASSOC", "TRUST")

# Case-sensitive phrases that mark a fiduciary party (trustee, referee, estate).
FIDUCIARY_PHRASES = ("TRUSTEE", "REFEREE", "WILL AND TESTAMENT")

# The two study neighbourhoods and their ZIP codes.
NEIGHBORHOODS = {
    "10468": "fordham",
    "10458": "fordham",
    "11238": "prospect",
    "11205": "prospect",
}

# ZIP codes of the optional ZIP filter on buyer-type sales.
STUDY_ZIPCODES = ("11238", "11205")

# First construction years of the building eras, named by the era they start;
# earlier years are "before_1947".
# 1947 and 1974 are the cut-off years the city's rent-control and
# rent-stabilization laws use to decide which buildings they cover.
BUILDING_ERAS = (
    (1947, "1947_to_1973"),
    (1974, "1974_on"),
)
UNKNOWN_ERA = "unknown"

SELLER_ROLE = 1
BUYER_ROLE = 2

LITERAL = "literal"
INTENDED = "intended"


@dataclass(frozen=True)
class Rules:
    """Constants of the sale filter, the party classifier and the fiduciary exclusion.

    ``mode`` selects how the fiduciary exclusion reads:

    * ``literal`` keeps a party unless its name is NULL or holds *every*
      fiduciary phrase ("does not match at least one phrase").  Names such as
      ``JO DOE TRUSTEE`` therefore stay, and count as ``corp`` because they hold
      ``TRUST``.  In the person-to-corp test a seller side is "not corp" unless
      its names jointly hold every keyword.
    * ``intended`` drops a party whose name holds *any* fiduciary phrase, and a
      seller side is "person" only when its names hold none of the keywords.
    """

    doctype: str = "DEED"
    since: _dt.date = _dt.date(2003, 1, 1)
    min_amount: Decimal = Decimal(100)
    corp_keywords: tuple[str, ...] = CORP_KEYWORDS
    fiduciary_phrases: tuple[str, ...] = FIDUCIARY_PHRASES
    seller_role: int = SELLER_ROLE
    buyer_role: int = BUYER_ROLE
    mode: str = LITERAL
    neighborhoods: dict = field(default_factory=lambda: dict(NEIGHBORHOODS))

    def __post_init__(self):
        if self.mode not in (LITERAL, INTENDED):
            raise ValueError(f"mode must be {LITERAL!r} or {INTENDED!r}, not {self.mode!r}")
        if not self.corp_keywords:
            raise ValueError("corp_keywords must not be empty")

    def with_mode(self, mode: str) -> "Rules":
        return replace(self, mode=mode)

    @property
    def intended(self) -> bool:
        return self.mode == INTENDED


DEFAULT_RULES = Rules()
INTENDED_RULES = Rules(mode=INTENDED)
