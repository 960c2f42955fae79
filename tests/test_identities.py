"""Customers behind orders, and connected components, against a plain union-find."""

from __future__ import annotations

import random
import re

import pytest

from orderlens.operators.components import connected_components
from orderlens.plans.lists import customer_identities
from tests.plain import table


class Groups:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a, b):
        self.parent[self.find(a)] = self.find(b)

    def sets(self):
        out = {}
        for x in self.parent:
            out.setdefault(self.find(x), set()).add(x)
        return {frozenset(s) for s in out.values()}


def test_components_of_chains_stars_and_random_links(spark):
    numbers = list(range(200))
    random.Random(5).shuffle(numbers)
    links = list(zip(numbers[:60], numbers[1:60]))                      # a long chain
    links += [(numbers[60], x) for x in numbers[61:120]]                # a star
    links += [tuple(random.Random(i).sample(numbers[120:], 2)) for i in range(50)]
    links += [(3000, 3000), (None, 1), links[0]]
    expected = Groups()
    for a, b in links:
        if a is not None and a != b:
            expected.join(a, b)
    found = {}
    for node, component in connected_components(spark.createDataFrame(links, "a long, b long")).collect():
        found.setdefault(component, set()).add(node)
    assert {frozenset(s) for s in found.values()} == expected.sets()
    assert all(component in nodes for component, nodes in found.items())


def plain_identities(folder: str) -> dict:
    groups = Groups()
    for channel, name, phone, login, place in (
            ("marketplace", "mp_orders", "phone", "user_login", ("delivery_address", "delivery_city", "delivery_state", "delivery_postcode")),
            ("direct", "direct_orders", "mobile", None, ("address", "city", "state", "pincode"))):
        for row in table(folder, name):
            if row.get("deleted_at"):
                continue
            own = f"{channel}:{row['order_id']}"
            groups.find(own)
            digits = re.sub("[^0-9]", "", row[phone] or "")
            if len(digits) >= 10:
                groups.join(own, ("phone", digits[-10:]))
            if login and (row[login] or "").strip(" "):
                groups.join(own, ("login", row[login].strip(" ").lower()))
            where = tuple((row[c] or "").strip(" ").lower() for c in place)
            if all(where):
                groups.join(own, ("address", where))
    out = {}
    for members in groups.sets():
        orders = [m for m in members if isinstance(m, str)]
        out.update({tuple(m.split(":", 1)): (min(orders), len(orders)) for m in orders})
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_customers_equal_a_plain_version(spark, data_root, name):
    folder = f"{data_root}/{name}"
    found = {(r.channel, r.order_id): (r.customer_id, r.customer_orders) for r in customer_identities(spark, folder).collect()}
    assert found == plain_identities(folder)
