"""Mappings from job title words to canonical English terms, lowercased and without accents."""

ABBREVIATIONS = {
    "ai": "artificial intelligence",
    "bi": "business intelligence",
    "cv": "computer vision",
    "db": "database",
    "dba": "database administrator",
    "dev": "developer",
    "dir": "director",
    "ds": "data scientist",
    "eng": "engineer",
    "engr": "engineer",
    "jr": "junior",
    "mgr": "manager",
    "ml": "machine learning",
    "mle": "machine learning engineer",
    "nlp": "natural language processing",
    "sr": "senior",
    "vp": "vice president",
}

# For each English term, its French, Spanish, German, Polish, Russian and Japanese forms.
TRANSLATIONS = {
    "analyst": "analyste analista analytiker analityk аналитик アナリスト 分析担当",
    "architect": "architecte arquitecta arquitecto architekt архитектор アーキテクト",
    "consultant": "consultante consultor consultora berater konsultant консультант コンサルタント",
    "data": "donnees datos daten danych данных データ",
    "data analyst": "datenanalyst datenanalystin",
    "data architect": "datenarchitekt datenarchitektin",
    "data engineer": "dateningenieur dateningenieurin",
    "data scientist": "datenwissenschaftler datenwissenschaftlerin",
    "developer": "developpeur developpeuse desarrollador entwickler programista разработчик 開発者",
    "director": "directeur directrice directora direktor dyrektor директор ディレクター",
    "engineer": "ingenieur ingenieure ingeniera ingeniero ingenieurin inzynier инженер エンジニア",
    "manager": "gestionnaire gerente managerin kierownik менеджер マネージャー",
    "researcher": "chercheur chercheuse investigador forscher badacz исследователь 研究員",
    "scientist": "scientifique cientifica cientifico wissenschaftler naukowiec サイエンティスト",
    "specialist": "specialiste especialista spezialist specjalista специалист スペシャリスト",
}

# Stop words that carry no information about the job.
STOP_WORDS = (
    "and",
    "d",
    "de",
    "del",
    "des",
    "du",
    "en",
    "et",
    "for",
    "fur",
    "of",
    "the",
    "und",
    "по",
)

GLOSSARY = {
    **ABBREVIATIONS,
    **{
        form: english
        for english, forms in TRANSLATIONS.items()
        for form in forms.split()
    },
    **dict.fromkeys(STOP_WORDS, ""),
}

# English keywords that distinguish jobs. A title part containing one is not treated as a team name.
SENIORITY_WORDS = (
    "apprentice assistant associate chief entry executive graduate head i ii iii intern iv junior "
    "lead mid president principal senior staff student trainee vice"
).split()
ROLE_WORDS = (
    "administrator analyst architect consultant developer director engineer manager officer "
    "researcher scientist specialist"
).split()
SPECIALITY_WORDS = (
    "analysis analytics data database engineering intelligence language learning mlops research "
    "science software statistics vision"
).split()
