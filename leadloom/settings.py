"""Business settings. Every function that depends on one takes it as a parameter."""

from dataclasses import dataclass
from datetime import datetime

# Entered by agents when a customer provides no phone number.
PLACEHOLDER_PHONE = "0000000000"

# Orders whose package name contains this text do not qualify a customer as a buyer.
EXCLUDED_PACKAGE_TEXT = "uni"

# Default campaign family and name for rosters and extracts.
CAMPAIGN_FAMILY = "Partner Demo"
CAMPAIGN_NAME = "Shop_Demo_Team_North_c1"

# Substrings removed from campaign names, in this order, to build report labels.
LABEL_FRAGMENTS = ("Shop_Consult-Demo_", "Shop_Consult_Demo_", "Shop_")

# Campaign name keywords that identify the target segment: non-buyers or buyers.
NON_BUYERS = "nobuy"
BUYERS = "isbuy"
SEGMENTS = (NON_BUYERS, BUYERS)

# Attribution window: an order placed within this many hours of a handout is attributed to it.
ORDER_WINDOW_HOURS = 336

# Run time for the named queries, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 7, 1, 6)

SEED = 20250701


@dataclass(frozen=True)
class Funnel:
    """Sales funnel definition, based on stages in the CRM's status lists."""

    category_id: int = 11
    # A LIKE pattern for the name of the status list.
    list_pattern: str = "DEAL_STAGE%"
    min_sort: int = 20
    max_sort: int = 100
    # The stage sort value at which each funnel level starts, from level 1 up.
    level_sorts: tuple[int, ...] = (30, 40, 50, 60, 70, 80, 90, 100)
    # The level at which a deal is handed out to the closing team.
    handout_level: int = 5
    won_stage: str = "C11:WON"

    @property
    def milestones(self) -> dict[str, int]:
        """Mapping of milestone columns (`l1`, `l2`, ...) to their stage sort values."""
        return {
            f"l{level}": sort for level, sort in enumerate(self.level_sorts, start=1)
        }


SALES_FUNNEL = Funnel()


@dataclass(frozen=True)
class RoutingRules:
    """Rules for deriving a campaign name from a phone number's funnel stage and purchases."""

    general_prefix: str = "Shop_Consult_Demo_"
    product_prefix: str = "Shop_Consult-Demo_"
    # Product lines with dedicated campaigns. The first key that matches the group name is used.
    product_keys: tuple[str, ...] = ("Edu", "Babi", "Tutor")
    funnel: Funnel = SALES_FUNNEL
    excluded_package_text: str = EXCLUDED_PACKAGE_TEXT
    # Route by the number of product groups purchased instead of the rank of the latest one.
    count_groups: bool = False


ROUTING_RULES = RoutingRules()
