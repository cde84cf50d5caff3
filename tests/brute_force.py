"""Brute-force reference implementations of the operators."""

import math


def groups_of(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        smaller, larger = sorted(
            [
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ],
            key=len,
        )
        larger |= smaller
        component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def distance_km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat_a - lat_b) / 2)
    sin_half_dlon = math.sin((lon_a - lon_b) / 2)
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(
                sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
            )
        )
    )


def neighbours_within(locations, radius_km):
    """Map each name in `locations` to its (distance, name) neighbours within `radius_km`, nearest first."""
    neighbours = {}
    for name, point in locations.items():
        pairs = sorted(
            (distance_km(point, other_point), other_name)
            for other_name, other_point in locations.items()
        )
        neighbours[name] = [
            (km, other_name)
            for km, other_name in pairs
            if km <= radius_km and other_name != name
        ]
    return neighbours


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left != right),
                )
            )
    return costs[-1]


def area_under_curve(scores, labels):
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
