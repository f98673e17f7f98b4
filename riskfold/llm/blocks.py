"""HTML pages as sequences of text blocks with their tag paths, and made-up pages to learn from."""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskfold.llm.hashing import NOT_ALPHANUMERIC, WordHasher

#: Elements whose content is never page text.
HIDDEN = frozenset("head noscript script style svg template textarea title".split())
#: Elements that can stand in a head; any other one, or text, ends a head left open.
IN_HEAD = frozenset("base head link meta noscript script style template title".split())
#: Elements that stay inside a line of text; every other tag ends the block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What an opening tag closes when its end tag was left out.
CLOSED_BY = {"li": "li", "p": "p", "dt": "dd dt", "dd": "dd dt", "tr": "td th tr", "td": "td th", "th": "td th", "option": "option"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|textarea|title|noscript|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
                     r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

PATH_BUCKETS, WORD_BUCKETS = 512, 1024

#: Typical wording around articles, for made-up pages: for each language its common small words, then phrases by kind.
WORDING = [
    {"small": "the of and to in a is that was for it with as on be at by this from or had not are but they we you your our all",
     "note": "we use cookies to improve your experience|accept all cookies|manage your privacy settings|this site uses cookies|read our privacy policy|subscribe to our newsletter|sign up for updates by email|by continuing you agree to the use of cookies",
     "ad": "advertisement|sponsored content|buy now and save|special offer free shipping|shop the sale today|limited time discount|order now",
     "form": "enter your email address|your name|password|submit|search|log in|send message|required field",
     "comments": "great article thanks for sharing|i totally agree with you|leave a reply|posted a comment|reply|thanks for this post|i disagree with this comment"},
    {"small": "der die das und in zu den von ist mit sich auf für nicht ein eine als auch es an werden aus er hat dass wir sie ihre unsere alle",
     "note": "wir verwenden cookies um ihre erfahrung zu verbessern|alle cookies akzeptieren|datenschutz einstellungen verwalten|diese website nutzt cookies|newsletter abonnieren|mit der nutzung stimmen sie der verwendung von cookies zu",
     "ad": "anzeige|werbung|jetzt kaufen und sparen|sonderangebot kostenloser versand|nur heute rabatt|jetzt bestellen",
     "form": "ihre e-mail adresse eingeben|ihr name|passwort|absenden|suche|anmelden|nachricht senden|pflichtfeld",
     "comments": "toller artikel danke|ich stimme dir zu|antworten|kommentar schreiben|danke für den beitrag"},
    {"small": "le la les de des et en un une du que est pour qui dans sur pas au par plus ce il avec sont nous vous votre nos tous",
     "note": "nous utilisons des cookies pour améliorer votre expérience|accepter tous les cookies|gérer vos paramètres de confidentialité|ce site utilise des cookies|abonnez-vous à notre newsletter",
     "ad": "publicité|contenu sponsorisé|achetez maintenant|offre spéciale livraison gratuite|soldes remise|commandez maintenant",
     "form": "entrez votre adresse e-mail|votre nom|mot de passe|envoyer|rechercher|connexion|champ obligatoire",
     "comments": "merci pour cet article|je suis d'accord avec vous|répondre|laisser un commentaire"},
    {"small": "el la los las de y en que un una por con no para su es al lo como más del se fue nosotros usted nuestro todos",
     "note": "utilizamos cookies para mejorar su experiencia|aceptar todas las cookies|configurar la privacidad|este sitio utiliza cookies|suscríbete a nuestro boletín",
     "ad": "publicidad|contenido patrocinado|compra ahora|oferta especial envío gratis|descuento rebajas|pide ahora",
     "form": "introduce tu correo electrónico|tu nombre|contraseña|enviar|buscar|iniciar sesión|campo obligatorio",
     "comments": "gracias por el artículo|estoy de acuerdo contigo|responder|deja un comentario"},
]


@dataclass
class Block:
    """One run of text, its white space folded, below ``path``: tags with their classes, ids and roles."""

    text: str
    path: tuple[str, ...]
    linked: int  # characters inside links


def text_blocks(page: str) -> list[Block]:
    """The page's blocks in order.  Unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = at = links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(name for _, name in stack if name), linked))
        parts.clear()
        linked = 0

    def leave_head(body_begins: bool) -> None:
        if body_begins and stack and stack[-1][0] == "head":
            stack.pop()

    for found in _MARKUP.finditer(page):
        if found.start() > at:
            leave_head(not page[at:found.start()].isspace())
            parts.append(page[at:found.start()])
            linked += (found.start() - at) * (links > 0)
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        leave_head(not found["end"] and tag not in IN_HEAD)
        if tag in INLINE:
            links = max(0, links + (-1 if found["end"] else 1)) if tag == "a" else links
            if tag == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if found["end"]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID:
            while stack and stack[-1][0] in CLOSED_BY.get(tag, "").split():
                stack.pop()
            names = " ".join("".join(n) for n in _NAMES.findall(found["rest"])) if found["rest"] else ""
            stack.append((tag, f"{tag} {names.lower()}" if names else tag))
    leave_head(bool(page[at:].strip()))
    parts.append(page[at:])
    flush()
    return [b for b in blocks if not HIDDEN.intersection(p.split(" ")[0] for p in b.path)]


_hashed: dict[tuple[str, int], int] = {}


def bucket(name: str, buckets: int) -> int:
    if len(_hashed) > 1 << 17:
        _hashed.clear()
    key = name, buckets
    if key not in _hashed:
        _hashed[key] = zlib.crc32(name.encode()) % buckets
    return _hashed[key]


def block_vector(block: Block, out: np.ndarray) -> None:
    """Fill ``out`` but for the words: hashed names on the tag path, length, share of linked text."""
    for depth, element in enumerate(reversed(block.path)):
        for name in re.split(r"[\s_-]+", element):
            out[bucket(name, PATH_BUCKETS)] = max(out[bucket(name, PATH_BUCKETS)], 1.0 if depth < 3 else 0.7)
    size = len(block.text)
    out[-3:] = min(1.0, size / 400), min(1.0, block.linked / size), size < 25


_hasher = WordHasher(separators=NOT_ALPHANUMERIC)


WIDTH = PATH_BUCKETS + WORD_BUCKETS + 3


def page_matrix(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for block, row in zip(blocks, out):
        block_vector(block, row)
    first, words = _hasher(pa.array([block.text.lower() for block in blocks], pa.string()))
    number = np.diff(first)  # of all words in each block
    cells = np.repeat(np.arange(len(blocks)), number) * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    counts = np.bincount(cells, minlength=len(blocks) * WORD_BUCKETS).reshape(len(blocks), WORD_BUCKETS)
    out[:, PATH_BUCKETS:-3] = counts / np.sqrt(np.maximum(number, 1))[:, None]
    return out


#: Containers that tell nothing about what they hold.
PLAIN = [["div", "p"], ["div"], ["p"], ["div", "div", "p"]]


def made_up_page(random: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """Blocks of an invented page and which of them are its main text.

    Layouts vary: semantic or plain containers, and boilerplate around, between
    and inside the parts of the article.  Notices, adverts, forms and comments
    have typical wording, which alone tells them apart in plain containers.
    """
    pick = lambda options: options[random.integers(len(options))]
    syllables = "an be co da en fi go ha in jo ka la mi no or pa re sa ti un ve wi".split()
    wording = pick(WORDING)
    small = wording["small"].split()
    word = lambda: pick(small) if random.random() < 0.4 else "".join(pick(syllables) for _ in range(random.integers(1, 5)))
    text = lambda low, high: " ".join(word() for _ in range(random.integers(low, high)))

    def typical(kind: str, more: int) -> str:
        """Some phrases of a kind, often with other words around them."""
        phrases = wording[kind].split("|")
        return " ".join([*(pick(phrases) for _ in range(random.integers(1, 4))), *([text(1, more)] if random.random() < 0.5 else [])])

    blocks: list[Block] = []
    labels: list[bool] = []

    def put(path: list[str], words: str, main: bool, linked: bool = False) -> None:
        blocks.append(Block(words, ("html", "body", *path), len(words) * linked))
        labels.append(main)

    def boilerplate(base: list[str]) -> None:
        kind = pick(["menu", "menu", "footer", "side", "note", "form", "comments", "ad", "header"])
        plain = random.random() < 0.4
        if kind == "menu":
            box = pick([["nav", "ul", "li"], ["div menu", "ul", "li"], ["div navbar navigation", "div"], ["header", "nav", "ul", "li"], ["ul breadcrumb", "li"], ["div pagination"], ["div tags"], ["div share social"], ["div related", "ul", "li"]])
            for _ in range(random.integers(2, 9)):
                put([*base, *box], text(1, 4), False, True)
        elif kind == "comments":
            box = pick([["section comments", "div comment", "p"], ["div comments", "article comment", "p"], ["div id comments", "ol comment list", "li comment", "p"], ["div disqus thread reply", "p"]])
            for _ in range(random.integers(1, 6)):
                put([*base, *(pick(PLAIN) if plain else box)], typical("comments", 20), False)
        else:
            box = pick({"footer": [["footer"], ["div footer"], ["footer", "p"], ["div copyright"], ["div site footer", "p"]],
                        "side": [["aside"], ["aside", "p"], ["div sidebar", "p"], ["div sidebar widget", "li"], ["aside", "h3"]],
                        "note": [["div cookie notice", "p"], ["div cookie banner"], ["div alert notice"], ["div popup modal", "p"], ["div newsletter subscribe", "p"], ["div consent", "p"], ["div role alert"], ["div disclaimer", "p"]],
                        "form": [["form", "label"], ["form", "p"], ["form", "button"], ["form search", "div"], ["button"], ["select", "option"]],
                        "ad": [["div ad"], ["div ads"], ["div advert", "p"], ["div advertisement"], ["div sponsored promo", "p"], ["div banner ad"], ["aside ad", "p"]],
                        "header": [["header"], ["header", "p"], ["div header", "div"], ["header", "div logo"], ["div top bar"]]}[kind])
            for _ in range(random.integers(1, 4)):
                put([*base, *(pick(PLAIN) if plain and kind in wording else box)], typical(kind, 10) if kind in wording else text(1, 30), False, random.random() < 0.2)

    around = pick([["div wrapper"], ["div page container"], [], [], []])
    for _ in range(random.integers(0, 4)):
        boilerplate(around)
    main = [*around, *pick([["article"], ["article"], ["article post"], ["main"], ["main", "article"], ["div content"], ["div id content main"], ["div article body"], ["div post entry content"], ["section", "article"], ["div story text"], ["div"], ["div"], []])]
    for k in range(random.integers(1, 14)):
        tag = "h1" if k == 0 and random.random() < 0.8 else pick([["p"]] * 12 + [["h2"], ["h3"], ["blockquote", "p"], ["ul", "li"], ["pre"], ["section", "p"], ["div", "p"], ["table", "tr", "td"], ["figure", "figcaption"], []])
        put([*main, *([tag] if isinstance(tag, str) else tag)], text(1, 4) if random.random() < 0.15 else text(3, 80), True, random.random() < 0.03)
        if random.random() < 0.06:
            boilerplate(main)
    for _ in range(random.integers(0, 4)):
        boilerplate(pick([around, around, main]))
    return blocks, np.array(labels)
