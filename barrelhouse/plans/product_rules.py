"""Default classification rules for the product dimension.

Rules are tried in order on the untrimmed source text, case-insensitively;
``%`` matches any run of characters, and the first rule with a matching
pattern wins. The labels are the warehouse's English attribute values.
"""

from __future__ import annotations

# Category from the product description, with the fallback label.
CATEGORY_RULES = [
    (["%Cola%"], "Cola"),
    (["%Beer%", "%Cerveza%"], "Beer"),
    (["%Soda%", "%Gaseosa%"], "Soda"),
    (["%Juice%", "%Jugo%"], "Juices"),
    (["%Energy%", "%Monster%", "%Red Bull%"], "Energy Drinks"),
]
CATEGORY_OTHER = "Other"

# Presentation and capacity in litres from the package text. A package that
# matches none keeps its own trimmed text as presentation and holds 0 litres;
# a missing one gets the fallback label.
PRESENTATION_RULES = [
    (["%1%L%"], "Bottle 1L", "1.000"),
    (["%2%L%"], "Bottle 2L", "2.000"),
    (["%670%cm3%", "%670%cc%"], "Bottle 670cm3", "0.670"),
    (["%330%cm3%", "%330%cc%"], "Can 330cm3", "0.330"),
    (["%500%cm3%", "%500%cc%"], "Can 500cm3", "0.500"),
]
UNKNOWN_CAPACITY = "0.000"
PRESENTATION_UNSPECIFIED = "Unspecified"

# Container from the package text, with the fallback label.
CONTAINER_RULES = [
    (["%Bottle%", "%Botella%", "%L%", "%670%"], "Bottle"),
    (["%Can%", "%Lata%", "%330%", "%500%"], "Can"),
]
CONTAINER_UNSPECIFIED = "Unspecified"

# A description containing any of these marks a diet product.
DIET_PATTERNS = ["%Diet%", "%Zero%", "%Light%"]
