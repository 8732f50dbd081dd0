"""The programme's business rules, defined in one place so that callers can override them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from footfall.periods import Period

# Sign-up source codes shown in the member report, with their column prefixes, in column order.
SOURCE_LABELS = {
    "08": "hq",
    "03": "rh",
    "09": "itiandi",
    "02": "tpq",
    "07": "fstd",
    "05": "cqtd",
}

# Contract type codes and their labels: points, coupon, discount, gift, no cooperation.
CONTRACT_LABELS = {0: "积分", 1: "优惠券", 2: "折扣", 3: "礼品", 4: "非合作"}

# Ids of service desks and test POS terminals, which record sales but are not shops.
NON_SHOP_IDS = (49, 58, 160, 161)


@dataclass(frozen=True)
class Correction:
    """An override that includes frozen members' sales for one shop and period in that shop's historical metrics."""

    shop_id: int
    period: Period


# The default correction: five days at shop 144 in December 2015.
CORRECTIONS = (Correction(144, Period.between("2015-12-07", "2015-12-12")),)


@dataclass(frozen=True)
class Rules:
    """Report configuration for sales exclusions, corrections, code labels and mall sort order.

    Attributes:
        locale: Collation locale for mall names, such as ``zh`` for pinyin. Defaults to code point order.
    """

    non_shops: Sequence[int] = NON_SHOP_IDS
    corrections: Sequence[Correction] = CORRECTIONS
    source_labels: Mapping[str, str] = field(default_factory=SOURCE_LABELS.copy)
    contract_labels: Mapping[int, str] = field(default_factory=CONTRACT_LABELS.copy)
    locale: str | None = None

    def __post_init__(self) -> None:
        # One null in a NOT IN list would silently drop every shop.
        if not all(isinstance(shop_id, int) for shop_id in self.non_shops):
            raise ValueError(
                f"non-shop ids must be whole numbers, got {self.non_shops!r}"
            )


DEFAULT_RULES = Rules()
