"""Fixed display names and recommended actions of the customer clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Cluster number (0 = highest mean spend) -> display name.
CLUSTER_NAMES = {0: "VIP", 1: "프리미엄", 2: "이탈위험", 3: "일반", 4: "신규"}

# Display name -> three recommended actions, in display order.
SEGMENT_STRATEGIES = {
    "VIP": [
        "VIP 전용 혜택 제공 및 독점 상품 제안",
        "맞춤형 리워드 프로그램 강화",
        "개인 맞춤형 추천 상품 제공",
    ],
    "프리미엄": [
        "충성 고객 혜택 제공",
        "정기적인 감사 이벤트 초대",
        "추천 상품 및 서비스 업셀링",
    ],
    "이탈위험": [
        "고가 상품 추천",
        "프리미엄 멤버십 제공",
        "특별 이벤트 초대",
    ],
    "일반": [
        "재참여 유도 메시지 전송",
        "할인 쿠폰 제공",
        "맞춤형 재참여 캠페인",
    ],
    "신규": [
        "일반 마케팅 캠페인 참여 유도",
        "포인트 적립 제공",
        "구매 빈도 증가를 위한 프로모션",
    ],
}


def cluster_name(cluster: Column) -> Column:
    """Display name of a cluster number; unknown numbers -> null."""
    pairs = []
    for number, name in CLUSTER_NAMES.items():
        pairs += [F.lit(number), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), cluster)


def strategies_table(spark: SparkSession) -> DataFrame:
    """segment, strategies ARRAY<STRING> (five rows)."""
    return spark.createDataFrame(list(SEGMENT_STRATEGIES.items()),
                                 "segment string, strategies array<string>")
