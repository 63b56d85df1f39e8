"""A small seed dataset of labelled URLs. All URLs are synthetic and use reserved domains."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import constant

# Site names and paths for gambling, pharmacy spam, advertising, adult, fraud and piracy pages.
BLOCKED_EXAMPLES = """
    lucky-casino/bonus/free-spins  casino-royal777/slots/jackpot  bet-now/odds/live
    best-bets/betting/tips  poker-cash/deposit-bonus  online-slots/play/roulette
    sportwetten-bonus/casino  apuestas-gratis/bono  jackpot-win/lottery/claim  topbets24/signup
    pills-direct/order/no-prescription  cheap-meds/pills/discount  buy-diet-pills/offer
    rx-cheap/buy-now  miracle-weightloss/pills  steroids-cheap/order  cheap-replica/watches
    ads-server/click/2291  click-track/redirect/88120  adtrack/pixel.gif  popunder-ads/banner/728
    affiliate-clicks/go/offer  tracker-ads/impression/5  buy-followers/cheap  backlinks-cheap/buy
    xxx-videos/adult/hot  free-porn/watch/4410  sex-cams/live  adult-dating/hookup  escort-xxx/list
    free-prize/winner/claim  free-giftcard/claim-now  get-rich-quick/cash  payday-cash/loan/instant
    crypto-doubler/giveaway  verify-account-login/password  win-free-phone/prize
    warez-crack/keygen/download  free-torrent/crack/serial  cracked-apps/keygen.exe
""".split()

# Site names and paths for reference, news, educational, public sector and personal pages.
ALLOWED_EXAMPLES = """
    city-library/catalogue/history  university/physics/lecture-notes  docs/guide/installation.html
    daily-news/world/2024/elections  encyclopedia/wiki/photosynthesis  museum/exhibitions/ceramics
    recipes/soups/lentil  weather/forecast/tomorrow  open-science/papers/3181  school/timetable
    health-service/advice/sleep  hospital/departments/cardiology  parliament/debates/1207
    forum/threads/bicycle-repair  code/projects/parser/issues/42  maths/algebra/groups
    travel-notes/portugal/lisbon  gardening/roses/pruning  poetry/sonnets/18  history/empires
    zeitung/politik/artikel-5521  stadtwerke/kontakt  hochschule/studium  wanderwege/karte
    journal/culture/theatre  bibliotheque/livres/9034  mairie/horaires  cuisine/tarte-aux-pommes
    periodico/ciencia/7710.html  universidad/cursos  ayuntamiento/noticias  recetas/gazpacho
    free-software/licence  athletics/results/2023  railway/stations/north  bookshop/novels/661
    astronomy/planets/saturn  birdwatching/species/heron  music-theory/chords  chess-club/members
    statistics/population/tables  dictionary/words/between  architecture/bridges  languages/grammar
    annika-berg/about  the-workshop/posts/12  meridian/team  northwind/products/4471  atelier/
    foundation/reports/annual  engineering/articles/305  radio/programme  photo-journal/2022/08
    theatre/season  questions/1189/answers  handbook/chapter-3.html  archive/letters/1843
    orchard/visit  kestrel/manual  harbour/tides  lindenhof/zimmer  solstice/essays/27
    institute/research  magazine/issue/14  community/events  translation/glossary  geology/maps
    fernhill/  oakridge/3350  quill/notes  tamarind/menu  veranda/918.html
""".split()

# Both classes use the same subdomains and domains so that these do not leak the label.
SUBDOMAINS = ("www.", "", "m.", "blog.", "")
DOMAINS = ("example.com", "example.net", "example.org")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Return the examples as a DataFrame with `url` and `blocked` columns."""
    rows = []
    for pages, blocked in ((BLOCKED_EXAMPLES, True), (ALLOWED_EXAMPLES, False)):
        for page, subdomain, domain in zip(pages, cycle(SUBDOMAINS), cycle(DOMAINS)):
            site, _, path = page.partition("/")
            rows.append(
                {
                    "url": f"https://{subdomain}{site}.{domain}/{path}",
                    "blocked": blocked,
                }
            )
    examples = constant(rows, "array<struct<url: string, blocked: boolean>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(examples))
