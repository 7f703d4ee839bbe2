"""Schemas of the source feeds, with columns in file order."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
WALL_CLOCK = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS = build_schema(
    trip_duration=INT,
    start_time=WALL_CLOCK,
    stop_time=WALL_CLOCK,
    start_station_id=LONG,
    start_station_name=TEXT,
    start_lat=DOUBLE,
    start_lon=DOUBLE,
    end_station_id=LONG,
    end_station_name=TEXT,
    end_lat=DOUBLE,
    end_lon=DOUBLE,
    bike_id=LONG,
    user_type=TEXT,
    birth_year=INT,
    gender=INT,
)

PLACES = build_schema(
    place_id=LONG,
    place_name=TEXT,
    global_id=LONG,
    is_net_object=TEXT,
    operating_company=TEXT,
    type_object=TEXT,
    adm_area=TEXT,
    district=TEXT,
    address=TEXT,
    public_phone=TEXT,
    seats_count=INT,
    social_privileges=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    geo_data=TEXT,
)

PRODUCT_META = build_schema(
    asin=TEXT,
    title=TEXT,
    feature=TEXT,
    description=TEXT,
    price=TEXT,
    image_url=TEXT,
    image_url_high_res=TEXT,
    also_buy=ArrayType(TEXT),
    also_viewed=ArrayType(TEXT),
    sales_rank=TEXT,
    brand=TEXT,
    tech1=TEXT,
    tech2=TEXT,
)

# Maps product column names to their JSON field names, where the two differ.
PRODUCT_JSON_NAMES = {
    "image_url": "imageURL",
    "image_url_high_res": "imageURLHighRes",
    "sales_rank": "salesRank",
}
PRODUCT_JSON = build_schema(
    **{
        PRODUCT_JSON_NAMES.get(field.name, field.name): field.dataType
        for field in PRODUCT_META
    }
)

PRODUCT_RATINGS = build_schema(
    asin=TEXT, reviewer_id=TEXT, rating=DOUBLE, rated_at=LONG
)
MOVIES = build_schema(movie_id=LONG, title=TEXT, genres=TEXT)
MOVIE_RATINGS = build_schema(user_id=LONG, movie_id=LONG, rating=DOUBLE, rated_at=LONG)
ZONE_FEATURES = build_schema(
    feature_pos=LONG, zone_name=TEXT, borough=TEXT, geometry_json=TEXT
)
DELIVERED_LINES = build_schema(line_id=LONG, file_name=TEXT, line_no=INT, raw_line=TEXT)
