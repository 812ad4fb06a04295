"""Synthetic source tables small enough to calculate expected results by hand."""

from tests.builders import boundary, wkt_box, connector_group, station_record, vehicle

TABLES = {
    "tla_boundaries_raw": [
        boundary("Alpha", wkt_box(174, -41, 175, -40)),
        boundary("Ōtaki", wkt_box(176, -39, 177, -38), tla_name_ascii="Otaki"),
        boundary("Broken", boundary_wkt="POLYGON((oops"),
    ],
    "charging_station": [
        station_record(
            1,
            174.5,
            -40.5,
            "15/01/2020",
            [connector_group(50, count=2), connector_group(7.4, current="AC")],
        ),
        station_record(
            2,
            174.2,
            -40.2,
            "01/03/2020",
            [connector_group(22, current="AC"), connector_group(150, "Inoperative")],
        ),
        station_record(160478, 76.088402, -38.5, "31/03/2020", [connector_group(25)]),
        station_record(4, 170, -30, "10/02/2020", [connector_group(11, "Unknown")]),
    ],
    "motor_vehicle_raw": [
        vehicle(1, " alpha ", "ELECTRIC", 2019, 6),
        vehicle(2, "ALPHA", "PLUGIN PETROL HYBRID", 2020, 2),
        vehicle(3, "OTAKI", "electric", 2020, 3),
        vehicle(4, "ALPHA", "PETROL", 2020, 5),
        vehicle(5, "", "ELECTRIC", 2020, 1),
    ],
}
