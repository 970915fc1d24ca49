"""Personal data replaced by surrogates of the same kind and format.

Everything is expressed with built-in functions. Patterns find e-mail
addresses, phone numbers, network addresses, card and account numbers, social
security numbers, access keys and names. A name is known by a form of address
before it, or by a common given name before a capitalised word. Each distinct
entity gets a surrogate drawn by a keyed hash:

- digits stay digits, letters stay letters of the same script, and punctuation
  and case stay as written; card numbers get a valid check digit;
- the words of a name are replaced one by one, wherever they occur in the
  document, so "Smith" stays the person that "Mr. John Smith" was. Given names
  become given names of the same gender, and other names keep an ending that
  carries it;
- an entity gets the same surrogate wherever it occurs, also if it is spaced,
  punctuated or capitalised differently, or written without its country code;
- a surrogate that another entity got, or that is itself an entity of the
  corpus, is drawn again, so different entities stay different. Where short
  entities leave no free surrogate, surrogates become longer.

Whoever has the key can recompute surrogates. It comes from the caller or from
the session's ``spark.tickframe.surrogateKey``. Without either, each call draws
a key of its own and forgets it.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.common import read_table, store

KEY_SETTING = "spark.tickframe.surrogateKey"

#: Forms of address.
_TITLE = (
    r"(?:Mr|Mrs|Ms|Miss|Mister|Dr|Doctor|Prof|Professor|Sir|Dame|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|"
    r"Señora?|Srta|Sra?|Dra|Don|Doña|Господин|Госпожа|Κύριος|Κυρία)\.? "
)
#: Common given names, by which a name without a form of address is known.
FEMALE_NAMES = (
    "Alice Amelia Ana Anna Anne Barbara Beatrice Camille Carmen Catherine Chloe Christine Clara Daniela Diana Elena "
    "Elisabeth Elizabeth Emily Emma Eva Hannah Helen Ingrid Irina Isabel Jane Jennifer Jessica Julia Karen Katharina "
    "Laura Linda Lisa Lucia Margaret Maria Marie Marta Mary Monika Natalia Nicole Nina Olga Patricia Petra Rachel "
    "Sabine Sarah Sofia Sophie Susan Susanne Svetlana Tatiana Ursula Анна Елена Ирина Мария Наталья Ольга Светлана "
    "Татьяна Ελένη Κατερίνα Μαρία"
).split()
MALE_NAMES = (
    "Alexander Andreas Andrew Anthony Antonio Bernard Boris Brian Carlos Charles Christopher Daniel David Dieter "
    "Dmitri Edward Emil Eric Fernando François Friedrich Georg George Hans Heinrich Henry Igor Ivan Jacques James "
    "Javier Jean John Jorge José Joseph Juan Jürgen Karl Kevin Klaus Lars Louis Luis Manuel Michael Miguel Mikhail "
    "Nicolas Nikolai Oleg Oliver Pablo Patrick Paul Pedro Peter Philippe Pierre Richard Robert Sergei Stefan Stephen "
    "Thomas Vladimir Walter William Wolfgang Александр Алексей Борис Владимир Дмитрий Иван Михаил Николай Сергей "
    "Γιώργος Δημήτρης Νίκος"
).split()
#: Words that begin the next sentence or clause rather than continue a name.
_NO_NAME = (
    r"(?!(?:The|This|That|And|But|He|She|It|We|They|You|His|Her|In|On|At|To|For|From|If|When|As|Is|Was|Der|Die|Das|"
    r"Und|Er|Sie|Es|Wir|Im|Am|El|Los|Las|En|Il|Elle|Les|Et)(?!\p{L}))"
)
_INITIALS = r"(?:\p{Lu}\. ?)*+(?:(?:von|van|vom|zu|de|del|der|den|di|da|dos|la|le|al|bin|ibn) )*+"
_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{L}++(?:-\p{Lu}\p{L}++)*+"
_FIRST, _NEXT = _INITIALS + _WORD, " " + _INITIALS + _NO_NAME + _WORD
_GIVEN = rf"(?:{'|'.join(FEMALE_NAMES + MALE_NAMES)})(?!\p{{L}})"
_NAME = (
    rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{_TITLE})*+{_GIVEN}(?:-\p{{Lu}}\p{{L}}++)?(?:{_NEXT}){{1,2}}"
    rf"|(?:{_TITLE})++{_FIRST}(?:{_NEXT})?)"
)

#: Card numbers: unbroken, or in the groups that issuers print. Fixed groups end
#: where the next number begins.
_CARD = "|".join(
    [
        r"\d{13,19}",
        r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![ -]?\d))?",
        r"\d{4}[ -]\d{6}[ -]\d{4,5}",
        r"\d{4}[ -]\d{5}[ -]\d{6}",
        r"\d{4}[ -]\d{4}[ -]\d{5}",
        r"\d{6}[ -]\d{13}",
        r"\d{8}[ -]\d{8}",
    ]
)
#: Phone numbers: ten digits in groups, international ones, and national ones
#: that begin with 0.
_PHONE = "|".join(
    [
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"\+\d{8,15}",
        r"\+\d{1,3}[ .-]?(?:\(0\) ?)?\(?\d{1,5}\)?[ ./-]"
        r"(?:\d{3,5}[ .-]\d{3,4}|\d{3}(?:[ .-]\d{2}){2}|\d{2}(?:[ .-]\d{2}){1,3}|\d{4,8})",
        r"\(?0[1-9]\d{1,3}\)?[ /-]\d{5,8}",
        r"\(?0[1-9]\d{0,3}\)? \d{3,4} \d{3,4}",
        r"0[1-9](?:[ .-]\d{2}){4}",
        r"0[1-9]\d{8,9}",
    ]
)

#: Kind and pattern of each entity, the more specific ones first. Those of
#: numbers look at one character before anything else, which saves most of the time.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": r"(?<!\w)(?:[0-9a-fA-F]{32,}+|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{20,}+)(?!\w)",
    "ip": r"(?=\d)(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)",
    "ssn": r"(?=\d)(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": rf"(?=\d)(?<![\w-])(?:{_CARD})(?![\w-])",
    "phone": rf"(?=[\d+(])(?<![\w+])(?:{_PHONE})(?!\w)",
    "iban": r"(?=[A-Z])(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "name": _NAME,
}
ANY = "|".join(PATTERNS.values())
_NO_NAMES = "|".join(pattern for kind, pattern in PATTERNS.items() if kind != "name")
#: The country code that North American numbers are written with or without.
_COUNTRY = r"^\+1[ .-]?(?=(?:[^0-9]*[0-9]){10}$)"

#: Letters that stand for each other, by script.
_LETTERS = [
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "áéíóúàèùâêîôûäöüãåëìïòõøýæœ",
    "çñšžčćłńśźżřťďňğşđ",
    "аеиоуыэюяёіїє",
    "бвгджзклмнпрстфхцчшйщ",
    "αεηιουωάέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
]
#: What stands for any other letter or number of a script.
_OTHERS = {
    r"\p{N}": "0123456789",
    r"\p{IsHan}": "王李张刘陈杨赵黄周吴徐孙",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてとなにのはひふほまみむめもやゆよらりるれろわ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテトナニノハヒフホマミムメモヤユヨラリルレロワ",
    r"\p{IsHangul}": "김이박최정강조윤장임한오서신권황안송류홍",
    r"\p{IsArabic}": "ابتجحخدرزسشصضطعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsThai}": "กขคงจฉชซญดตถทธนบปผพฟมยรลวสหอ",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढतथदधनपफबभमयरलवशषसह",
    r"\p{IsCyrillic}": "бвгджзклмнпрстфхцчшйщ",
    r"\p{IsGreek}": "βγδζθκλμνξπρστφχψ",
    r"\p{L}": "bcdfghjklmnpqrstvwxyz",
}
#: Parts of invented names by script: beginnings, middles, endings of female and
#: of male given names, and links to a last vowel.
_NAME_PARTS = {
    r"^\p{IsCyrillic}": (
        "Бал Бер Бор Вал Вел Вер Гал Гор Дар Дол Зар Кал Кар Кор Лад Лен Мал Мар Мил Мор Нел Пол Рад Ром Сав Сел Тал Тар Тих Яр",
        "ба бо ва ве ви да де ди до ла ле ли ло ма ме ми на не ни но ра ре ри ро са се та те ти то",
        "на ния ра лия ля", "н р с л м", "н р л в м",
    ),
    r"^\p{IsGreek}": (
        "Βαλ Βερ Γαλ Γερ Δελ Δορ Ζαν Θαλ Θεμ Καλ Καρ Κορ Λαμ Λεν Μαν Μαρ Μελ Ναλ Ξαν Παλ Περ Ραλ Σαλ Σελ Ταλ Τερ Φαλ Φιλ Χαρ",
        "βα βο δα δε δι δο κα κο λα λε λι λο μα με μι μο να νε νι νο ρα ρε ρι ρο σα σι τα τε τι το",
        "να ρα λη νια", "νος ρης λος μος", "ν ρ λ μ",
    ),
    "": (
        "Bal Ber Bran Cal Car Cor Dal Den Dor El Fal Fen Gar Gel Hal Har Hel Jan Jor Kal Kar Kel Lan Len Lor Mal Mar Mel "
        "Mor Nal Nor Pal Per Ral Ran Rol Sal Sel Sol Tal Tam Tel Tor Val Vel Ver Vin Wal Wen Wil",
        "ba be bo da de di do ga la le li lo ma me mi mo na ne ni no ra re ri ro sa se ta te ti to va ve vi",
        "na ra lia nia lla tta", "n r s l rd rt", "n r l s m v",
    ),
}
#: Draws in which numbers and addresses keep their length.
_SAME_LENGTH = 6
_SPACED = ("phone", "card", "ssn", "iban", "secret")


def _kind(entity: Column) -> Column:
    tests = [(kind, entity.rlike(f"^(?:{pattern})$")) for kind, pattern in PATTERNS.items()]
    return reduce(lambda rest, t: F.when(t[1], t[0]).otherwise(rest), reversed(tests[:-1]), F.lit(tests[-1][0]))


def _core(kind: Column, entity: Column) -> Column:
    """What two spellings of one entity have in common."""
    plain = F.when(kind == "phone", F.regexp_replace(entity, _COUNTRY, "")).otherwise(entity)
    return F.lower(F.when(kind.isin(*_SPACED), F.regexp_replace(plain, r"[^\p{L}\p{N}]", "")).otherwise(plain))


def _invented_name(core: Column, byte, turn: int) -> Column:
    """A name that can be spoken, of the script and gender of ``core``; each
    turn adds a syllable."""

    def built(parts: tuple[str, ...]) -> Column:
        pick = lambda text, i: F.element_at(F.split(F.lit(text), " "), byte(F.lit(i)) % len(text.split()) + 1)
        starts, middles, female, male, links = parts
        last = F.right(core, F.lit(1))
        ending = (
            F.when(core.isin(*map(str.lower, FEMALE_NAMES)), pick(female, 1))
            .when(core.isin(*map(str.lower, MALE_NAMES)), pick(male, 1))
            .when(last.rlike("[aeiouyáéíóúаеиоуыяюαειουηωάέήίόύώ]"), F.concat(pick(links, 1), last))
            .when(last.rlike("[nrslmtdkвнрлмкνρςλ]"), last)
            .otherwise(F.substr(F.lit(links.replace(" ", "")), (byte(F.lit(1)) % len(links.split()) + 1), F.lit(1)))
        )
        return F.lower(F.concat(pick(starts, 0), *[pick(middles, 2 + i) for i in range(turn + 1)], ending))

    scripts = list(_NAME_PARTS.items())
    return reduce(lambda rest, s: F.when(core.rlike(s[0]), built(s[1])).otherwise(rest), reversed(scripts[:-1]), built(scripts[-1][1]))


def _with_check_digit(number: Column) -> Column:
    """``number`` with its last digit set so that the card's check sum holds."""
    body = F.substr(number, F.lit(1), F.length(number) - 1)
    weighed = lambda i: F.substr(body, F.length(body) - i, F.lit(1)).cast("int") * (2 - i % 2)
    total = F.aggregate(
        F.sequence(F.lit(0), F.length(body) - 1), F.lit(0), lambda sum_, i: sum_ + weighed(i) - F.when(weighed(i) > 9, 9).otherwise(0)
    )
    return F.concat(body, ((10 - total % 10) % 10).cast("string"))


def _other(char: Column, draw: Column, hexadecimal: Column) -> Column:
    """The letter or digit that replaces ``char`` by a drawn number."""
    pick = lambda letters: F.substr(F.lit(letters), (draw % len(letters) + 1).cast("int"), F.lit(1))
    out = F.when(hexadecimal & char.rlike("[0-9a-f]"), pick("0123456789abcdef")).when(
        char.rlike("[0-9]"), pick("0123456789")
    )
    for letters in _LETTERS:
        out = out.when(F.instr(F.lit(letters), char) > 0, pick(letters))
    for script, letters in _OTHERS.items():
        out = out.when(char.rlike(script), pick(letters))
    return out.otherwise(char)


def _draw(digest: Column, kind: Column, core: Column, turn: int) -> Column:
    """Surrogate of a core: character by character from its keyed hash, names
    by syllables. Country codes stay. Later turns add a character each, so that
    some surrogate is free."""
    more = max(0, turn + 1 - _SAME_LENGTH)
    byte = lambda i: F.conv(F.substr(digest, (i % 63 * 2 + 1).cast("int"), F.lit(2)), 16, 10).cast("int")
    model = lambda text: F.regexp_extract(F.concat(F.lit("n"), text), r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
    longer = lambda text: F.concat(text, F.repeat(model(text), more)) if more else text
    replaced = lambda text, skip: F.array_join(
        F.transform(
            F.split(longer(text), ""),
            lambda c, i: F.when(i < skip, c).otherwise(
                _other(c, byte(i), (kind == "secret") & core.rlike("^[0-9a-f]+$"))
            ),
        ),
        "",
    )
    host = F.substring_index(F.substring_index(core, "@", -1), ".", 1)
    email = F.concat(
        replaced(F.substring_index(core, "@", 1), F.lit(0)), F.lit("@"), replaced(host, F.lit(0)), F.lit(".example.com")
    )
    part = lambda i: (byte(i) * 256 + byte(i + 4)) % 1000 if more else byte(i)
    ip = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), part), ".")
    skip = F.when(kind == "iban", 2).when((kind == "phone") & (F.length(core) > 10), F.length(core) - 10).otherwise(0)
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "name", _invented_name(core, byte, turn))
        .when(kind == "card", _with_check_digit(replaced(core, F.lit(0))))
        .otherwise(replaced(core, skip))
    )


def _as_written(kind: Column, entity: Column, core: Column) -> Column:
    """The surrogate ``core`` with the punctuation and case of ``entity``; what
    it is longer by comes last."""
    country = F.when(kind == "phone", F.regexp_extract(entity, _COUNTRY, 0)).otherwise("")
    body = F.substr(entity, F.length(country) + 1)
    place = lambda i: F.when(
        kind.isin(*_SPACED), F.length(F.regexp_replace(F.substr(body, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
    ).otherwise(i + 1)
    capitals = (body == F.upper(body)) & (body != F.lower(body))
    rest = F.substr(core, place(F.length(body) - 1) + 1)
    chars = F.transform(
        F.split(body, ""),
        lambda c, i: F.when(~c.rlike(r"[\p{L}\p{N}]"), c)
        .when(capitals | (c != F.lower(c)), F.upper(F.substr(core, place(i), F.lit(1))))
        .otherwise(F.substr(core, place(i), F.lit(1))),
    )
    name = F.when(capitals, F.upper(core)).otherwise(F.initcap(core))
    return F.when(kind.isin("email", "ip"), core).when(kind == "name", name).otherwise(
        F.concat(country, F.array_join(chars, ""), F.when(capitals, F.upper(rest)).otherwise(rest))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``surrogate`` of each distinct (kind, core): all different, and none of
    them an entity itself."""
    entities = store(entities.select("kind", "core").distinct())
    taken = entities.select("kind", F.col("core").alias("surrogate"), F.lit(0).alias("rank"), "core")
    settled, left, turn = None, entities, 0
    while turn == 0 or not left.isEmpty():
        digest = F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "core", F.lit(str(turn))).cast("binary"), 512)
        drawn = left.withColumn("digest", digest).select(
            "kind", "core", _draw(F.col("digest"), F.col("kind"), F.col("core"), turn).alias("surrogate")
        )
        claims = taken.union(drawn.select("kind", "surrogate", F.lit(2), "core"))
        first = claims.groupBy("kind", "surrogate").agg(F.min(F.struct("rank", "core")).alias("first"))
        judged = store(
            drawn.join(first, ["kind", "surrogate"]).withColumn(
                "won", (F.col("first.rank") == 2) & (F.col("first.core") == F.col("core"))
            )
        )
        won = judged.where("won").select("kind", "core", "surrogate")
        settled = won if settled is None else settled.union(won)
        taken = taken.union(won.select("kind", "surrogate", F.lit(1), "core"))
        left, turn = judged.where("not won").select("kind", "core"), turn + 1
    return settled


def _name_words(found: Column) -> Column:
    """The words of the names among ``found``, without forms of address."""
    names = F.filter(found, lambda e: e.rlike(f"^(?:{_NAME})$"))
    bare = F.transform(names, lambda n: F.regexp_replace(n, f"^(?:{_TITLE})+", ""))
    return F.array_distinct(F.regexp_extract_all(F.array_join(bare, " "), F.lit(r"\p{Lu}\p{L}+"), F.lit(0)))


def _pattern(words: Column) -> Column:
    """What to replace in a document: numbers and addresses, and the ``words``
    of its names wherever they stand."""
    own = F.concat(F.lit(_NO_NAMES + r"|(?=\p{Lu})(?<!\p{L})(?iu:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(words) > 0, own).otherwise(F.lit(_NO_NAMES))


def replace_personal_data(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", key: str | None = None
) -> DataFrame:
    """``row`` (the document), its new ``text`` and the ``entities`` replaced
    in it, as (kind, surrogate) in text order; each word of a name is one.

    Texts without personal data, null and empty ones stay as they are, and
    texts of any length are read whole. Repeated rows get equal texts. Only
    documents with personal data are shuffled. A capitalised word that follows
    a name directly counts as part of it.
    """
    key = key or docs.sparkSession.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col(f"row.`{text_col}`")
    some = packed.where(text.rlike(ANY)).select("row", F.col(f"row.`{id_col}`").alias("id"), F.xxhash64(text).alias("of"))
    again = F.regexp_extract_all(text, _pattern(F.col("words")), F.lit(0))
    found = (
        some.withColumn("found", F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
        .withColumn("words", _name_words(F.col("found")))
        .select("id", "of", F.when(F.size("words") > 0, again).otherwise(F.col("found")).alias("found"))
    )
    kind, core = _kind(F.col("entity")), _core(F.col("kind"), F.col("entity"))
    each = store(
        found.select("id", "of", F.posexplode("found").alias("at", "entity")).withColumn("kind", kind).withColumn("core", core)
    )
    written = _as_written(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("surrogate")
    by_doc = (
        each.join(surrogates(each, key), ["kind", "core"])
        .select("id", "of", F.struct("at", "kind", written).alias("one"), F.when(F.col("kind") == "name", F.col("entity")).alias("word"))
        .groupBy("id", "of")
        .agg(F.array_sort(F.collect_set("one")).alias("ones"), F.collect_set("word").alias("words"))
        .withColumn("pattern", _pattern(F.col("words")))
    )
    changed = some.join(by_doc, some["id"].eqNullSafe(by_doc["id"]) & (some["of"] == by_doc["of"])).select(
        "row",
        F.array_join(
            F.zip_with(
                F.split(text, F.col("pattern"), -1), F.col("ones.surrogate"), lambda gap, s: F.concat(gap, F.coalesce(s, F.lit("")))
            ),
            "",
        ).alias("text"),
        F.transform("ones", lambda o: F.struct(o["kind"].alias("kind"), o["surrogate"].alias("surrogate"))).alias("entities"),
    )
    same = packed.where(text.isNull() | ~text.rlike(ANY)).select(
        "row", text.alias("text"), F.array().cast("array<struct<kind:string,surrogate:string>>").alias("entities")
    )
    return same.union(changed)


def surrogate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    found = replace_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "text", F.size("entities").cast("long").alias("n_entities"), "entities")


def with_surrogates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars`` to match."""
    found = replace_personal_data(docs)
    own = {"text": F.col("text"), "n_chars": F.when(F.size("entities") == 0, F.col("row.n_chars")).otherwise(F.length("text"))}
    return found.select(*[own.get(c, F.col(f"row.{c}")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
