import json

from reelkit.operators.contracts import conform

# Made-up request records for the contract check.
RECORDS = [
    {"requestId": "r1", "timestamp": 1704067200000, "userId": "7", "modelName": "als"},
    {"requestId": "r2", "timestamp": 1.0, "userId": 7, "modelName": "als", "numRecommendations": 5},
    {"timestamp": 1.5, "userId": "7", "modelName": None, "extra": True},
]


def test_request_contract(spark):
    df = spark.createDataFrame([(json.dumps(r),) for r in RECORDS] + [("{broken",)], "text string")
    df = df.selectExpr("text", "try_parse_json(text) AS doc")
    got = {r.text: r for r in conform(df, "doc", "RecommendationRequest").collect()}
    ok = got[json.dumps(RECORDS[0])]
    assert ok.valid and json.loads(ok.record)["numRecommendations"] == 10
    second = got[json.dumps(RECORDS[1])]
    assert second.reasons == ["userId: not string"]
    assert json.loads(second.record)["timestamp"] == 1 and json.loads(second.record)["numRecommendations"] == 5
    third = got[json.dumps(RECORDS[2])]
    assert third.reasons == ["requestId: missing", "timestamp: not long", "modelName: missing"]
    assert got["{broken"].reasons == ["not a JSON object"]


def test_enum_symbols(spark):
    rec = {"requestId": "r", "timestamp": 1, "userId": "u", "modelName": "m", "modelVersion": "v",
           "recommendations": [], "processingTime": 3, "status": "done"}
    df = spark.createDataFrame([(json.dumps(rec),)], "text string").selectExpr("try_parse_json(text) AS doc")
    r = conform(df, "doc", "RecommendationResponse").first()
    assert r.reasons == ["status: not one of success, partial, error"]
    assert "status" not in json.loads(r.record)
