"""Word lists for the PII labelers."""

from __future__ import annotations

from dataclasses import dataclass


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


@dataclass(frozen=True)
class Gazetteer:
    """Lowercase word lists for gazetteer lookups.

    The defaults are short lists for English, German, French and Spanish; pass larger ones for better coverage.
    """

    given_names: frozenset[str] = _word_set(
        "alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elizabeth emily emma "
        "francisco hans isabel jacques james jane javier jean jennifer john jose josé joseph juan julia karen klaus "
        "laura linda luis manuel maria maría marie mary michael michel monika nathalie patricia paul pedro peter "
        "philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
    )
    surnames: frozenset[str] = _word_set(
        "anderson becker bernard brown davis doe dubois dupont durand fernandez fernández fischer garcia garcía "
        "gonzalez gonzález hernandez jackson johnson jones lee lefebvre leroy lopez lópez martin martinez martínez "
        "meyer miller moore moreau müller perez pérez rodriguez rodríguez sanchez sánchez schmidt schneider smith "
        "taylor thompson wagner weber williams wilson"
    )
    streets: frozenset[str] = _word_set(
        "ave avenue blvd boulevard court drive lane rd road square st street way"
    )
    # Words that mark a capitalised phrase as the name of something other than a person.
    institutions: frozenset[str] = _word_set(
        "academy airport association bank city college company corporation county department foundation group hospital "
        "hotel inc institute library licence license ltd museum park press prize school society station university"
    )
    top_level_domains: frozenset[str] = _word_set(
        "au ca ch co com de edu es eu fr gov info io it mx net nl org uk us"
    )


# Context words indicating that the following value is PII, by kind.
_MAIL_CUES = _word_set("contact correo courriel e-mail email mail write")
_PHONE_CUES = _word_set(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
CUES = {
    "email": _MAIL_CUES,
    "ip": _word_set("address client ip login visitor"),
    "card": _word_set("amex card carte credit debit karte mastercard tarjeta visa"),
    "phone": _PHONE_CUES,
    "mailbox": _MAIL_CUES,
    "telephone": _PHONE_CUES,
    "ssn": _word_set("security social ssn taxpayer"),
    "birthdate": _word_set(
        "birth birthday born dob geboren nacida nacido naissance née"
    ),
    "address": _word_set("address adresse deliver dirección lives living resides ship"),
    "name": _word_set(
        "dear dr frau herr madame miss monsieur mr mrs ms name prof regards señor señora sincerely"
    ),
}

# Context words indicating that the following number is not PII.
NON_PII_CUES = _word_set(
    "build chapter invoice isbn model order part published ref release section serial sku version"
)

# Card number prefixes of the major card networks.
CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "65",
)
