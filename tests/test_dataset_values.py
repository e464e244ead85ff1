"""Every column of the stat-site datasets comes from the right column of its page.

The pages are made up for the test: each cell holds the number of its column,
so a value tells where it was read.
"""

import pytest

from turfstat.plans.site import dataset_rows, parse_pages
from turfstat.plans.specs import SITE_SPECS

#: Labels of each dataset's table in page order, with the published column where there is one.
LAYOUTS = {
    "teamstandard": (
        "Squad = Team, # Pl, Age, Poss, MP, Starts, Min, 90s, Gls = Goals, Ast = Assists, G-PK = npGoals, PK = Penalties, PKatt, "
        "CrdY = CardsYellow, CrdR = CardsRed, Gls = Goals90, Ast = Assists90, G+A = GI90, G-PK = npGoals90, G+A-PK = npGI90, xG = "
        "xG, npxG = npxG, xA = xA, npxG+xA = npxGI, xG = xG90, xA = xA90, xG+xA = xGI90, npxG = npxG90, npxG+xA = npxGI90"
    ),
    "opponentstandard": (
        "Squad = Team, # Pl, Age, Poss, MP, Starts, Min, 90s, Gls = Goals, Ast = Assists, G-PK = npGoals, PK = Penalties, PKatt, "
        "CrdY = CardsYellow, CrdR = CardsRed, Gls = Goals90, Ast = Assists90, G+A = GI90, G-PK = npGoals90, G+A-PK = npGIc90, xG "
        "= xGc, npxG = npxGc, xA, npxG+xA = npxGIc, xG = xGc90, xA, xG+xA = xGIc90, npxG = npxGc90, npxG+xA = npxGIc90"
    ),
    "playerstandard": (
        "Rk, Player = Player, Nation = Nation, Pos = Pos, Squad, Age = Age, Born, MP = MP, Starts = Starts, Min = Min, 90s = "
        "Played90s, Gls = Goals, Ast = Assists, G-PK = npGoals, PK = Penalties, PKatt = PenaltyAttempts, CrdY = CardsYellow, CrdR "
        "= CardsRed, Gls = G90, Ast = A90, G+A = GI90, G-PK = npG90, G+A-PK = npGI90, xG = xG, npxG = npxG, xA = xA, npxG+xA = "
        "npxGPlusxA, xG = xG90, xA = xA90, xG+xA = xGI90, npxG = npxG90, npxG+xA = npxGI90, Matches"
    ),
    "players_misc": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, CrdY, CrdR, 2CrdY, Fls = FoulsCommitted, Fld = FoulsDrawn, Off "
        "= Offsides, Crs, Int, TklW, PKwon = PenaltiesWon, PKcon = PenaltiesConceded, OG = OwnGoals, Recov = BallsRecovered, Won "
        "= AerialsWon, Lost = AerialsLost, Won% = AerialPercentage, Matches"
    ),
    "playingtime": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, MP, Min, Mn/MP = MinsPerMatch, Min% = MinsPercentage, 90s, Starts, "
        "Mn/Start = MinsPerStart, Compl, Subs = Subs, Mn/Sub = MinsPerSub, unSub = Benched, PPM, onG = TeamGonPitch, onGA = "
        "TeamGConPitch, +/- = TeamGMinusTeamGConPitch, +/-90 = TeamGMinusTeamGConPitch90, On-Off = "
        "TeamGonPitchMinusTeamGNotonPitch90, onxG = xTeamGonPitch, onxGA = xTeamGConPitch, xG+/- = xTeamGMinusxTeamGConPitch, "
        "xG+/-90 = xTeamGMinusxTeamGConPitch90, On-Off = xTeamGonPitchMinusxTeamGNotonPitch90, Matches"
    ),
    "defensivestats": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, Tkl = TackledPlayers, TklW = TacklesWinBall, Def 3rd = "
        "TacklesDefThird, Mid 3rd = TacklesMidThird, Att 3rd = TacklesAttThird, Tkl = DriblersTackled, Att = "
        "DribblesPlusTacklesLost, Tkl% = DribblersTackledPercentage, Past = DribbledPast, Press = Presses, Succ = "
        "PressesSuccessful, % = PressesSuccessfulPercentage, Def 3rd = PressesDefThird, Mid 3rd = PressesMidThird, Att 3rd = "
        "PressesAttThird, Blocks = BlockedBall, Sh = BlockedShots, ShSv = BlockedSoT, Pass = BlockedPasses, Int = Interceptions, "
        "Tkl+Int = TacklesPlusInterceptions, Clr = Clearances, Err = ErrortoShot, Matches"
    ),
    "shootingstats": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, Gls, Sh = ShotsTotal, SoT = SoT, SoT% = SoTPct, Sh/90 = "
        "Shots90, SoT/90 = SoT90, G/Sh = GoalsPerShot, G/SoT = GPerSoT, Dist = ShotDistanceAverage, FK = FKShot, PK, PKatt, xG, "
        "npxG, npxG/Sh = npxGPerShot, G-xG = GMinusxG, np:G-xG = npGMinusnpxG, Matches"
    ),
    "creativestats": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, SCA = ChancesCreated, SCA90 = ChancesCreated90, PassLive = "
        "LivePasstoShot, PassDead = DeadPasstoShot, Drib = DribbletoShot, Sh = ShottoShot, Fld = FoulstoShot, Def = "
        "DefensiveActiontoShot, GCA = BigChancesCreated, GCA90 = BigChancesCreated90, PassLive = LivePasstoGoal, PassDead = "
        "DeadPasstoGoal, Drib = DribbletoGoal, Sh = ShottoGoalShot, Fld = FoultoGoal, Def = DefensiveActiontoGoal, Matches"
    ),
    "passingstats": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, Cmp = PassesCompletedTotal, Att = PassesAttempted, Cmp% = "
        "PassCompletedPercentage, TotDist = PassDistanceTotal, PrgDist = PassDistanceProgressive, Cmp = PassCompletedShort, Att = "
        "PassAttemptedShort, Cmp% = PassCompletedShortPercentage, Cmp = PassCompletedMedium, Att = PassAttemptedMedium, Cmp% = "
        "PassCompletedMediumPercentage, Cmp = PassCompletedLong, Att = PassAttemptedLong, Cmp% = PassCompletedLongPercentage, "
        "Ast, xA, A-xA = AMinusxA, KP = KeyPasses, 1/3 = PassIntoAttThird, PPA = PassCompleted18Yard, CrsPA = "
        "CrossesCompleted18Yard, Prog = PassProgressive, Matches"
    ),
    "passtypestats": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, Att, Live = PassLiveBall, Dead = PassDeadBall, FK = "
        "PassFreeKick, TB = PassDefensive, Press = PassUnderPress, Sw = PassWide, Crs = Crosses, CK = Corners, In = CornersIn, "
        "Out = CornersOut, Str = CornersStraight, Ground = PassGround, Low = PassLow, High = PassHigh, Left = "
        "PassAttemptLeftFoot, Right = PassAttemptRightFoot, Head = PassAttemptHead, TI = ThrowInsTaken, Other = Other, Cmp, Off = "
        "PasstoOffside, Out = PasstoOutbound, Int = PassIntercepted, Blocks = PassBlocked, Matches"
    ),
    "possessionstats": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, Touches = Touches, Def Pen = TouchesDefPen, Def 3rd = "
        "TouchesDefThird, Mid 3rd = TouchesMidThird, Att 3rd = TouchesAttThird, Att Pen = TouchesAttPen, Live = Live, Succ = "
        "DribbleSuccess, Att = DribbleAttempt, Succ% = DribbleSuccessPercentage, #Pl = DribbledPlayers, Megs = Nutmegs, Carries = "
        "Carries, TotDist = CarriesTotalDistance, PrgDist = CarriesProgressiveDistance, Prog = CarriesProgressive, 1/3 = "
        "CarriesAtt3rd, CPA = Carries18Yard, Mis = FailedBallAttempt, Dis = LostBallTackle, Targ = PassReceiveAttempt, Rec = "
        "PassReceiveSuccess, Rec% = PassReceiveSuccessPercentage, Prog = PassReceiveProgressive, Matches"
    ),
    "keeperbasic": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, MP, Starts, Min, 90s, GA = GC, GA90 = GC90, SoTA = SoTA, Saves = "
        "Saves, Save% = SoTSavePercentage, W, D, L, CS = CS, CS% = CSPct, PKatt = PenaltiesAgainst, PKA = PenaltiesAllowed, PKsv "
        "= PenaltiesSaved, PKm = PenaltiesMissed, Save% = PenaltiesSavePercentage, Matches"
    ),
    "keeperadvanced": (
        "Rk, Player = Player, Nation, Pos, Squad, Age, Born, 90s, GA, PKA, FK = GCFreeKick, CK = GCCorner, OG = GCOwnGoal, PSxG = "
        "PostShotxG, PSxG/SoT = PostShotxGPerSoT, PSxG+/- = PostShotxGMinusGC, /90 = PostShotxGMinusGC90, Cmp = PassCompleted40Y, "
        "Att = PassAttempted40Y, Cmp% = PassCompleted40YPercentage, Att = PassAttemptedGoalKick, Thr = ThrowsAttempted, Launch% = "
        "PassCompleted40YPctMinusGoalKick, AvgLen = PassAvgLength, Att = GoalKickAttempted, Launch% = GoalKick40YPercentage, "
        "AvgLen = GoalKickAvgLength, Opp = CrossesAttemptOpponentPenArea, Stp = CrossesAttemptOpponentPenAreaStopped, Stp% = "
        "CrossesAttemptOpponentPenAreaStoppedPercentage, #OPA = DefensiveActionOutPenArea, #OPA/90 = DefensiveActionOutPenArea90, "
        "AvgDist = AvgDistanceFromGoalDefensiveAction, Matches"
    ),
}
PAGE_SCHEMA = ("doc_id long, snapshot_id string, comp_id long, league string, season int, kind string,"
               " fetched_at timestamp, landed_at timestamp, http_status int, html string")


def table(labels):
    head = "".join(f"<th>{label}</th>" for label in labels)
    return f"<table><tr>{head}</tr><tr>{''.join(f'<td>{i}</td>' for i in range(len(labels)))}</tr></table>"


@pytest.fixture(scope="module")
def parsed(spark):
    rows = []
    for i, spec in enumerate(SITE_SPECS):
        labels = [cell.split(" = ")[0] for cell in LAYOUTS[spec.name].split(", ")]
        tables = [table(["Squad"])] * spec.table_idx + [table(labels)] + [table(["Squad"])] * (2 - spec.table_idx)
        rows.append((i, "s", 1, "PRM", 2023, spec.kind, None, None, 200, f"<html>{''.join(tables)}</html>"))
    return parse_pages(spark.createDataFrame(rows, PAGE_SCHEMA)).cache()


@pytest.mark.parametrize("number, spec", list(enumerate(SITE_SPECS)), ids=[s.name for s in SITE_SPECS])
def test_columns_come_from_their_labels(parsed, number, spec):
    cells = [cell.split(" = ") for cell in LAYOUTS[spec.name].split(", ")]
    (row,) = dataset_rows(parsed.where(f"doc_id = {number}"), spec).collect()
    got = {name: float(value) for name, value in row.asDict().items() if name not in ("doc_id", "snapshot_id", "league", "season")}
    assert got == {cell[1]: i for i, cell in enumerate(cells) if len(cell) == 2}
