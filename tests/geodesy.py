"""Reference coordinate conversions, implemented independently of the library with published constants and iteration."""

import math

EARTH_RADIUS = 6378137.0

# Published Lambert-93 constants: eccentricity, cone constant, projection constant and pole coordinates.
ECCENTRICITY = 0.0818191910428158
CONE_CONSTANT = 0.7256077650532670
C = 11754255.426096
POLE = (700000.0, 12655612.049876)


def lambert_to_degrees(x, y):
    east, south = x - POLE[0], POLE[1] - y
    exp_isometric_lat = (C / math.hypot(east, south)) ** (1 / CONE_CONSTANT)
    latitude = 0.0
    for _ in range(12):
        e_sin_lat = ECCENTRICITY * math.sin(latitude)
        latitude = (
            2
            * math.atan(
                exp_isometric_lat
                * ((1 + e_sin_lat) / (1 - e_sin_lat)) ** (ECCENTRICITY / 2)
            )
            - math.pi / 2
        )
    return 3 + math.degrees(math.atan(east / south) / CONE_CONSTANT), math.degrees(
        latitude
    )


def degrees_to_lambert(lon, lat):
    e_sin_lat = ECCENTRICITY * math.sin(math.radians(lat))
    radius = (
        C
        * (
            math.tan(math.radians(45 + lat / 2))
            * ((1 - e_sin_lat) / (1 + e_sin_lat)) ** (ECCENTRICITY / 2)
        )
        ** -CONE_CONSTANT
    )
    angle = CONE_CONSTANT * math.radians(lon - 3)
    return POLE[0] + radius * math.sin(angle), POLE[1] - radius * math.cos(angle)


def degrees_to_mercator(lon, lat):
    return EARTH_RADIUS * math.radians(lon), EARTH_RADIUS * math.log(
        math.tan(math.radians(45 + lat / 2))
    )


def mercator_to_degrees(x, y):
    return (
        math.degrees(x / EARTH_RADIUS),
        math.degrees(2 * math.atan(math.exp(y / EARTH_RADIUS))) - 90,
    )
