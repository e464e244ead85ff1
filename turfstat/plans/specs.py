"""Declarative specs of the stat-site datasets.

Each spec names the page kind and table position it reads, the labels it
drops, how the remaining labels are named and the typed output columns.
The drop lists and rename maps define the published datasets' column
names: they must stay exactly as written for the output names to match.
Labels are the stat site's lower header row; a suffixed key such as
``Gls1`` means the second column labelled ``Gls`` (after dropping).
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Characters replaced in final player-table column names, in this order.
NAME_REPLACEMENTS = (("+", "Plus"), ("-", "Minus"), ("%", "Pct"), ("/", "Per"))


@dataclass(frozen=True)
class TableSpec:
    """How one dataset is read from one table of one page kind."""

    name: str
    kind: str
    table_idx: int
    drop: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]  # (output name, bigint|double|string)
    rename: dict[str, str] = field(default_factory=dict)
    # Team tables name their kept columns by position and need this width.
    width: int | None = None
    # Player tables: label whose repeated body rows are removed, and the key
    # that keeps the first row per value.
    skip_label: str | None = "Rk"
    key: str | None = "Player"

    @property
    def positional(self) -> bool:
        return self.width is not None

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.columns)


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in text.split(","):
        n, t = part.split()
        out.append((n, t))
    return tuple(out)


TEAM_STANDARD = TableSpec(
    name="teamstandard",
    kind="stats",
    table_idx=0,
    width=29,
    skip_label=None,
    key=None,
    # Labels dropped from the squad table.
    drop=("# Pl", "Age", "Poss", "MP", "Starts", "Min", "90s", "PKatt"),
    columns=_cols(
        "Team string, Goals bigint, Assists bigint, npGoals bigint, Penalties bigint, CardsYellow bigint,"
        " CardsRed bigint, Goals90 double, Assists90 double, GI90 double, npGoals90 double, npGI90 double,"
        " xG double, npxG double, xA double, npxGI double, xG90 double, xA90 double, xGI90 double,"
        " npxG90 double, npxGI90 double"
    ),
)

OPPONENT_STANDARD = TableSpec(
    name="opponentstandard",
    kind="stats",
    table_idx=1,
    width=29,
    skip_label=None,
    key=None,
    # Labels dropped from the opponent table (xA occurs twice; both go).
    drop=("# Pl", "Age", "Poss", "MP", "Starts", "Min", "90s", "PKatt", "xA"),
    columns=_cols(
        "Team string, Goals bigint, Assists bigint, npGoals bigint, Penalties bigint, CardsYellow bigint,"
        " CardsRed bigint, Goals90 double, Assists90 double, GI90 double, npGoals90 double, npGIc90 double,"
        " xGc double, npxGc double, npxGIc double, xGc90 double, xGIc90 double, npxGc90 double,"
        " npxGIc90 double"
    ),
)

PLAYER_STANDARD = TableSpec(
    name="playerstandard",
    kind="stats",
    table_idx=2,
    # Labels dropped from the standard player table.
    drop=("Matches", "Rk", "Born", "Squad"),
    # Renames of the standard player table; PKatt (not PKAtt) is the label
    # the site uses, and 90s gets a name that is a valid identifier.
    rename={
        "Gls": "Goals",
        "Ast": "Assists",
        "G-PK": "npGoals",
        "PK": "Penalties",
        "PKatt": "PenaltyAttempts",
        "CrdY": "CardsYellow",
        "CrdR": "CardsRed",
        "Gls1": "G90",
        "Ast1": "A90",
        "G+A": "GI90",
        "G+A-PK": "npGI90",
        "G-PK1": "npG90",
        "xG1": "xG90",
        "xA1": "xA90",
        "xG+xA": "xGI90",
        "npxG1": "npxG90",
        "npxG+xA1": "npxGI90",
        "90s": "Played90s",
    },
    columns=_cols(
        "Player string, Nation string, Pos string, Age string, MP bigint, Starts bigint, Min bigint,"
        " Played90s double, Goals bigint, Assists bigint, npGoals bigint, Penalties bigint,"
        " PenaltyAttempts bigint, CardsYellow bigint, CardsRed bigint, G90 double, A90 double, GI90 double,"
        " npG90 double, npGI90 double, xG double, npxG double, xA double, npxGPlusxA double, xG90 double,"
        " xA90 double, xGI90 double, npxG90 double, npxGI90 double"
    ),
)

PLAYERS_MISC = TableSpec(
    name="players_misc",
    kind="misc",
    table_idx=2,
    # Labels dropped from the miscellaneous player table.
    drop=("Matches", "Rk", "Nation", "Squad", "Pos", "Age", "Born", "90s", "CrdY", "CrdR", "Crs", "Int", "TklW", "2CrdY"),
    # Renames of the miscellaneous player table.
    rename={
        "Fls": "FoulsCommitted",
        "Fld": "FoulsDrawn",
        "Off": "Offsides",
        "PKwon": "PenaltiesWon",
        "PKcon": "PenaltiesConceded",
        "Recov": "BallsRecovered",
        "OG": "OwnGoals",
        "Won": "AerialsWon",
        "Lost": "AerialsLost",
        "Won%": "AerialPercentage",
    },
    columns=_cols(
        "Player string, FoulsCommitted bigint, FoulsDrawn bigint, Offsides bigint, PenaltiesWon bigint,"
        " PenaltiesConceded bigint, OwnGoals bigint, BallsRecovered bigint, AerialsWon bigint,"
        " AerialsLost bigint, AerialPercentage double"
    ),
)

PLAYING_TIME = TableSpec(
    name="playingtime",
    kind="playingtime",
    table_idx=2,
    # Labels dropped from the playing-time player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s", "MP", "Starts", "Compl", "Min", "PPM"),
    # Renames of the playing-time player table.
    rename={
        "Mn/MP": "MinsPerMatch",
        "Min%": "MinsPercentage",
        "Mn/Start": "MinsPerStart",
        "Mn/Sub": "MinsPerSub",
        "unSub": "Benched",
        "onG": "TeamGonPitch",
        "onGA": "TeamGConPitch",
        "+/-": "TeamG-TeamGConPitch",
        "+/-90": "TeamG-TeamGConPitch90",
        "On-Off": "TeamGonPitch-TeamGNotonPitch90",
        "onxG": "xTeamGonPitch",
        "onxGA": "xTeamGConPitch",
        "xG+/-": "xTeamG-xTeamGConPitch",
        "xG+/-90": "xTeamG-xTeamGConPitch90",
        "On-Off1": "xTeamGonPitch-xTeamGNotonPitch90",
    },
    columns=_cols(
        "Player string, MinsPerMatch double, MinsPercentage double, MinsPerStart double, Subs bigint,"
        " MinsPerSub double, Benched bigint, TeamGonPitch bigint, TeamGConPitch bigint,"
        " TeamGMinusTeamGConPitch bigint, TeamGMinusTeamGConPitch90 double,"
        " TeamGonPitchMinusTeamGNotonPitch90 double, xTeamGonPitch double, xTeamGConPitch double,"
        " xTeamGMinusxTeamGConPitch double, xTeamGMinusxTeamGConPitch90 double,"
        " xTeamGonPitchMinusxTeamGNotonPitch90 double"
    ),
)

DEFENSIVE = TableSpec(
    name="defensivestats",
    kind="defense",
    table_idx=2,
    # Labels dropped from the defensive-actions player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s"),
    # Renames of the defensive-actions player table.
    rename={
        "Tkl": "TackledPlayers",
        "TklW": "TacklesWinBall",
        "Def 3rd": "TacklesDefThird",
        "Mid 3rd": "TacklesMidThird",
        "Att 3rd": "TacklesAttThird",
        "Tkl1": "DriblersTackled",
        "Att": "Dribbles+TacklesLost",
        "Tkl%": "DribblersTackledPercentage",
        "Past": "DribbledPast",
        "Press": "Presses",
        "Succ": "PressesSuccessful",
        "%": "PressesSuccessfulPercentage",
        "Def 3rd1": "PressesDefThird",
        "Mid 3rd1": "PressesMidThird",
        "Att 3rd1": "PressesAttThird",
        "Blocks": "BlockedBall",
        "Sh": "BlockedShots",
        "ShSv": "BlockedSoT",
        "Pass": "BlockedPasses",
        "Int": "Interceptions",
        "Tkl+Int": "Tackles+Interceptions",
        "Clr": "Clearances",
        "Err": "ErrortoShot",
    },
    columns=_cols(
        "Player string, TackledPlayers bigint, TacklesWinBall bigint, TacklesDefThird bigint,"
        " TacklesMidThird bigint, TacklesAttThird bigint, DriblersTackled bigint,"
        " DribblesPlusTacklesLost bigint, DribblersTackledPercentage double, DribbledPast bigint,"
        " Presses bigint, PressesSuccessful bigint, PressesSuccessfulPercentage double,"
        " PressesDefThird bigint, PressesMidThird bigint, PressesAttThird bigint, BlockedBall bigint,"
        " BlockedShots bigint, BlockedSoT bigint, BlockedPasses bigint, Interceptions bigint,"
        " TacklesPlusInterceptions bigint, Clearances bigint, ErrortoShot bigint"
    ),
)

SHOOTING = TableSpec(
    name="shootingstats",
    kind="shooting",
    table_idx=2,
    # Labels dropped from the shooting player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s", "PK", "PKatt", "npxG", "xG", "Gls"),
    # Renames of the shooting player table.
    rename={
        "Sh": "ShotsTotal",
        "Sh/90": "Shots90",
        "SoT/90": "SoT90",
        "G/Sh": "GoalsPerShot",
        "Dist": "ShotDistanceAverage",
        "npxG/Sh": "npxGPerShot",
        "FK": "FKShot",
        "np:G-xG": "npG-npxG",
    },
    columns=_cols(
        "Player string, ShotsTotal bigint, SoT bigint, SoTPct double, Shots90 double, SoT90 double,"
        " GoalsPerShot double, GPerSoT double, ShotDistanceAverage double, FKShot bigint,"
        " npxGPerShot double, GMinusxG double, npGMinusnpxG double"
    ),
)

CREATIVE = TableSpec(
    name="creativestats",
    kind="gca",
    table_idx=2,
    # Labels dropped from the shot- and goal-creation player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s"),
    # Renames of the shot- and goal-creation player table.
    rename={
        "SCA": "ChancesCreated",
        "SCA90": "ChancesCreated90",
        "PassLive": "LivePasstoShot",
        "PassDead": "DeadPasstoShot",
        "Drib": "DribbletoShot",
        "Sh": "ShottoShot",
        "Fld": "FoulstoShot",
        "Def": "DefensiveActiontoShot",
        "GCA": "BigChancesCreated",
        "GCA90": "BigChancesCreated90",
        "PassLive1": "LivePasstoGoal",
        "PassDead1": "DeadPasstoGoal",
        "Drib1": "DribbletoGoal",
        "Sh1": "ShottoGoalShot",
        "Fld1": "FoultoGoal",
        "Def1": "DefensiveActiontoGoal",
    },
    columns=_cols(
        "Player string, ChancesCreated bigint, ChancesCreated90 double, LivePasstoShot bigint,"
        " DeadPasstoShot bigint, DribbletoShot bigint, ShottoShot bigint, FoulstoShot bigint,"
        " DefensiveActiontoShot bigint, BigChancesCreated bigint, BigChancesCreated90 double,"
        " LivePasstoGoal bigint, DeadPasstoGoal bigint, DribbletoGoal bigint, ShottoGoalShot bigint,"
        " FoultoGoal bigint, DefensiveActiontoGoal bigint"
    ),
)

PASSING = TableSpec(
    name="passingstats",
    kind="passing",
    table_idx=2,
    # Labels dropped from the passing player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s", "Ast", "xA"),
    # Renames of the passing player table.
    rename={
        "Cmp": "PassesCompletedTotal",
        "Att": "PassesAttempted",
        "Cmp%": "PassCompletedPercentage",
        "TotDist": "PassDistanceTotal",
        "PrgDist": "PassDistanceProgressive",
        "Cmp1": "PassCompletedShort",
        "Att1": "PassAttemptedShort",
        "Cmp%1": "PassCompletedShortPercentage",
        "Cmp2": "PassCompletedMedium",
        "Att2": "PassAttemptedMedium",
        "Cmp%2": "PassCompletedMediumPercentage",
        "Cmp3": "PassCompletedLong",
        "Att3": "PassAttemptedLong",
        "Cmp%3": "PassCompletedLongPercentage",
        "KP": "KeyPasses",
        "1/3": "PassIntoAttThird",
        "PPA": "PassCompleted18Yard",
        "CrsPA": "CrossesCompleted18Yard",
        "Prog": "PassProgressive",
    },
    columns=_cols(
        "Player string, PassesCompletedTotal bigint, PassesAttempted bigint, PassCompletedPercentage double,"
        " PassDistanceTotal bigint, PassDistanceProgressive bigint, PassCompletedShort bigint,"
        " PassAttemptedShort bigint, PassCompletedShortPercentage double, PassCompletedMedium bigint,"
        " PassAttemptedMedium bigint, PassCompletedMediumPercentage double, PassCompletedLong bigint,"
        " PassAttemptedLong bigint, PassCompletedLongPercentage double, AMinusxA double, KeyPasses bigint,"
        " PassIntoAttThird bigint, PassCompleted18Yard bigint, CrossesCompleted18Yard bigint,"
        " PassProgressive bigint"
    ),
)

PASS_TYPES = TableSpec(
    name="passtypestats",
    kind="passing_types",
    table_idx=2,
    # Labels dropped from the pass-types player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s", "Att", "Cmp"),
    # Renames of the pass-types player table; the two Out columns are the
    # corner outswingers and the passes out of bounds, in that order.
    rename={
        "Live": "PassLiveBall",
        "Dead": "PassDeadBall",
        "FK": "PassFreeKick",
        "TB": "PassDefensive",
        "Press": "PassUnderPress",
        "Sw": "PassWide",
        "Crs": "Crosses",
        "CK": "Corners",
        "In": "CornersIn",
        "Out": "CornersOut",
        "Str": "CornersStraight",
        "Ground": "PassGround",
        "Low": "PassLow",
        "High": "PassHigh",
        "Left": "PassAttemptLeftFoot",
        "Right": "PassAttemptRightFoot",
        "Head": "PassAttemptHead",
        "TI": "ThrowInsTaken",
        "Off": "PasstoOffside",
        "Out1": "PasstoOutbound",
        "Int": "PassIntercepted",
        "Blocks": "PassBlocked",
    },
    columns=_cols(
        "Player string, PassLiveBall bigint, PassDeadBall bigint, PassFreeKick bigint, PassDefensive bigint,"
        " PassUnderPress bigint, PassWide bigint, Crosses bigint, Corners bigint, CornersIn bigint,"
        " CornersOut bigint, CornersStraight bigint, PassGround bigint, PassLow bigint, PassHigh bigint,"
        " PassAttemptLeftFoot bigint, PassAttemptRightFoot bigint, PassAttemptHead bigint,"
        " ThrowInsTaken bigint, Other bigint, PasstoOffside bigint, PasstoOutbound bigint,"
        " PassIntercepted bigint, PassBlocked bigint"
    ),
)

POSSESSION = TableSpec(
    name="possessionstats",
    kind="possession",
    table_idx=2,
    # Labels dropped from the possession player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s"),
    # Renames of the possession player table; the first Prog column counts
    # progressive carries, the second progressive passes received, and the
    # dribbled-players label appears as #Pl or #PI.
    rename={
        "Def Pen": "TouchesDefPen",
        "Def 3rd": "TouchesDefThird",
        "Mid 3rd": "TouchesMidThird",
        "Att 3rd": "TouchesAttThird",
        "Att Pen": "TouchesAttPen",
        "Succ": "DribbleSuccess",
        "Att": "DribbleAttempt",
        "Succ%": "DribbleSuccessPercentage",
        "#Pl": "DribbledPlayers",
        "#PI": "DribbledPlayers",
        "Megs": "Nutmegs",
        "TotDist": "CarriesTotalDistance",
        "PrgDist": "CarriesProgressiveDistance",
        "Prog": "CarriesProgressive",
        "1/3": "CarriesAtt3rd",
        "CPA": "Carries18Yard",
        "Mis": "FailedBallAttempt",
        "Dis": "LostBallTackle",
        "Targ": "PassReceiveAttempt",
        "Rec": "PassReceiveSuccess",
        "Rec%": "PassReceiveSuccessPercentage",
        "Prog1": "PassReceiveProgressive",
    },
    columns=_cols(
        "Player string, Touches bigint, TouchesDefPen bigint, TouchesDefThird bigint, TouchesMidThird bigint,"
        " TouchesAttThird bigint, TouchesAttPen bigint, Live bigint, DribbleSuccess bigint,"
        " DribbleAttempt bigint, DribbleSuccessPercentage double, DribbledPlayers bigint, Nutmegs bigint,"
        " Carries bigint, CarriesTotalDistance bigint, CarriesProgressiveDistance bigint,"
        " CarriesProgressive bigint, CarriesAtt3rd bigint, Carries18Yard bigint, FailedBallAttempt bigint,"
        " LostBallTackle bigint, PassReceiveAttempt bigint, PassReceiveSuccess bigint,"
        " PassReceiveSuccessPercentage double, PassReceiveProgressive bigint"
    ),
)

KEEPER_BASIC = TableSpec(
    name="keeperbasic",
    kind="keepers",
    table_idx=2,
    # Labels dropped from the goalkeeping player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s", "MP", "Starts", "Min", "W", "D", "L"),
    # Renames of the goalkeeping player table.
    rename={
        "GA": "GC",
        "GA90": "GC90",
        "Save%": "SoTSavePercentage",
        "Save%1": "PenaltiesSavePercentage",
        "PKatt": "PenaltiesAgainst",
        "PKA": "PenaltiesAllowed",
        "PKsv": "PenaltiesSaved",
        "PKm": "PenaltiesMissed",
    },
    columns=_cols(
        "Player string, GC bigint, GC90 double, SoTA bigint, Saves bigint, SoTSavePercentage double,"
        " CS bigint, CSPct double, PenaltiesAgainst bigint, PenaltiesAllowed bigint, PenaltiesSaved bigint,"
        " PenaltiesMissed bigint, PenaltiesSavePercentage double"
    ),
)

KEEPER_ADVANCED = TableSpec(
    name="keeperadvanced",
    kind="keepersadv",
    table_idx=2,
    # Labels dropped from the advanced goalkeeping player table.
    drop=("Matches", "Rk", "Nation", "Pos", "Squad", "Age", "Born", "90s", "GA", "PKA"),
    # Renames of the advanced goalkeeping player table.
    rename={
        "FK": "GCFreeKick",
        "CK": "GCCorner",
        "OG": "GCOwnGoal",
        "PSxG": "PostShotxG",
        "PSxG/SoT": "PostShotxGPerSoT",
        "PSxG+/-": "PostShotxG-GC",
        "/90": "PostShotxG-GC90",
        "Cmp": "PassCompleted40Y",
        "Att": "PassAttempted40Y",
        "Cmp%": "PassCompleted40YPercentage",
        "Att1": "PassAttemptedGoalKick",
        "Thr": "ThrowsAttempted",
        "Launch%": "PassCompleted40Y%-GoalKick",
        "AvgLen": "PassAvgLength",
        "Att2": "GoalKickAttempted",
        "Launch%1": "GoalKick40YPercentage",
        "AvgLen1": "GoalKickAvgLength",
        "Opp": "CrossesAttemptOpponentPenArea",
        "Stp": "CrossesAttemptOpponentPenAreaStopped",
        "Stp%": "CrossesAttemptOpponentPenAreaStoppedPercentage",
        "#OPA": "DefensiveActionOutPenArea",
        "#OPA/90": "DefensiveActionOutPenArea90",
        "AvgDist": "AvgDistanceFromGoalDefensiveAction",
    },
    columns=_cols(
        "Player string, GCFreeKick bigint, GCCorner bigint, GCOwnGoal bigint, PostShotxG double,"
        " PostShotxGPerSoT double, PostShotxGMinusGC double, PostShotxGMinusGC90 double,"
        " PassCompleted40Y bigint, PassAttempted40Y bigint, PassCompleted40YPercentage double,"
        " PassAttemptedGoalKick bigint, ThrowsAttempted bigint, PassCompleted40YPctMinusGoalKick double,"
        " PassAvgLength double, GoalKickAttempted bigint, GoalKick40YPercentage double,"
        " GoalKickAvgLength double, CrossesAttemptOpponentPenArea bigint,"
        " CrossesAttemptOpponentPenAreaStopped bigint, CrossesAttemptOpponentPenAreaStoppedPercentage double,"
        " DefensiveActionOutPenArea bigint, DefensiveActionOutPenArea90 double,"
        " AvgDistanceFromGoalDefensiveAction double"
    ),
)

TEAM_SPECS = (TEAM_STANDARD, OPPONENT_STANDARD)
PLAYER_SPECS = (
    PLAYER_STANDARD,
    PLAYERS_MISC,
    PLAYING_TIME,
    DEFENSIVE,
    SHOOTING,
    CREATIVE,
    PASSING,
    PASS_TYPES,
    POSSESSION,
    KEEPER_BASIC,
    KEEPER_ADVANCED,
)
SITE_SPECS = TEAM_SPECS + PLAYER_SPECS
SPECS = {s.name: s for s in SITE_SPECS}


def specs_for_kind(kind: str) -> tuple[TableSpec, ...]:
    return tuple(s for s in SITE_SPECS if s.kind == kind)


# Number of tables a page of any kind must hold: the player table is third.
TABLES_NEEDED = 3
